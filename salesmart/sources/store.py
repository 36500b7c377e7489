"""Versioned tables on plain Parquet: write, audit, then publish.

Each write of a table goes to a new folder, so a job never overwrites the
table it reads from and the previous version stays readable until the new
one is complete.  A version becomes current only when it is published, which
appends one line to the store's manifest; gates run between the write and the
publish.  Users with a transactional table format can pass ``fmt="delta"``.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _filesystem(uri: str) -> tuple[pafs.FileSystem | None, str]:
    """The filesystem and path for a folder URI, or ``None`` when only Spark can reach it.

    Local paths, ``file:``, ``hdfs://`` (with libhdfs), ``s3://`` and ``gs://``
    are opened directly; other schemes (``s3a://``, ``abfss://`` ...) go through Spark.
    """
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + re.sub(r"^file:/*", "", uri)
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    try:
        return pafs.FileSystem.from_uri(uri)
    except Exception:  # scheme or client library not available on this machine
        return None, uri


@contextmanager
def unsorted_files(spark: SparkSession, open_files: int = 64) -> Iterator[None]:
    """Writes in this block keep the files of several partitions open instead of sorting rows by partition.

    A task then needs the memory of its open files, however many rows it writes.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, open_files)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


class TableStore:
    """Named tables below one root folder.

    The manifest is a folder of one-line JSON entries, one per publish, each
    written as its own small file by the driver: a publish never rewrites
    earlier entries, and an entry appears only once its file is complete.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._current: dict[str, str] = {}
        self._versions: dict[str, str] = {}
        self._fs, self._manifest = _filesystem(f"{self.root}/_manifest")

    def _new_version(self) -> str:
        return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]

    def stage(self, df: DataFrame, name: str) -> str:
        """Write ``df`` as a new, unpublished version of ``name``; return its path."""
        path = f"{self.root}/{name}/version-{self._new_version()}"
        df.write.format(self.fmt).mode("errorifexists").save(path)
        return path

    def publish(self, name: str, path: str, grown: bool = False) -> None:
        """Make a staged version the current one.

        With ``grown`` the path is that of an append-only table whose folder has new rows.
        """
        version = self._new_version() if grown else path.rsplit("version-", 1)[-1]
        self._versions[name] = version
        entry = {"table": name, "path": path, "version": version, "published_at": datetime.now(timezone.utc).isoformat()}
        if self._fs is None:
            line = self.spark.createDataFrame([(json.dumps(entry),)], "value string")
            line.coalesce(1).write.mode("overwrite").text(f"{self._manifest}/{version}-{name}")
            self._current[name] = path
            return
        self._fs.create_dir(self._manifest, recursive=True)
        target = f"{self._manifest}/{version}-{name}.json"
        with self._fs.open_output_stream(target + ".tmp") as out:
            out.write(json.dumps(entry).encode("utf-8"))
        self._fs.move(target + ".tmp", target)
        self._current[name] = path

    def current_path(self, name: str) -> str | None:
        """Path of the current version of ``name``, or None if never published."""
        if name in self._current:
            return self._current[name]
        if self._fs is None:
            return self._current_path_through_spark(name)
        try:
            infos = self._fs.get_file_info(pafs.FileSelector(self._manifest, allow_not_found=True))
        except FileNotFoundError:
            return None
        entries = sorted(i.path for i in infos if i.path.endswith(f"-{name}.json"))
        if not entries:
            return None
        with self._fs.open_input_stream(entries[-1]) as stream:
            entry = json.loads(stream.read().decode("utf-8"))
        path = self._current[name] = entry["path"]
        self._versions[name] = entry["version"]
        return path

    def current_version(self, name: str) -> str:
        """When the current version of ``name`` was written, as text that sorts by time; empty if there is none."""
        return self._versions[name] if self.current_path(name) else ""

    def _current_path_through_spark(self, name: str) -> str | None:
        try:
            entries = self.spark.read.text(f"{self._manifest}/*-{name}")
        except Exception:  # no entry yet
            return None
        latest = entries.select(F.get_json_object("value", "$.version").alias("v"), F.get_json_object("value", "$.path").alias("p"))
        row = latest.orderBy(F.col("v").desc()).limit(1).collect()
        if not row:
            return None
        self._current[name] = row[0]["p"]
        self._versions[name] = row[0]["v"]
        return row[0]["p"]

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise KeyError(f"table {name!r} has no published version in {self.root}")
        return self.spark.read.format(self.fmt).load(path)

    def read_staged(self, path: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(path)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Stage and publish at once (for tables without a gate); return the stored rows."""
        path = self.stage(df, name)
        self.publish(name, path)
        return self.read_staged(path)

    def name_in_catalog(self, name: str, database: str | None = None) -> None:
        """Let other jobs read the current version of ``name`` by name: ``spark.table(name)`` or SQL.

        The name is a view in the session's catalog.  Replacing it is one catalog change, so
        readers see the old version or the new one.
        """
        view = f"`{database}`.`{name}`" if database else f"`{name}`"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {self.fmt}.`{self.current_path(name)}`")
