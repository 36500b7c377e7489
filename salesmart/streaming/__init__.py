"""Structured Streaming jobs over landed files.

Files landing in a folder are read as a stream with a declared schema (no
inference).  Each file's modification time is its arrival time and becomes
the load time of its rows; its base name becomes ``_source_file``.
Progress is recorded in a checkpoint folder, so a stopped job resumes where
it stopped without skipping or repeating a file.
"""
