"""An append-only table whose files are listed, so that files can be swapped under its readers.

Every change is one small JSON file below ``_changes`` that names files added and
removed; the table is what was added and not removed.  A change counts as soon as its
file is there, so readers see all of it or nothing.  Writers never rewrite each
other's changes: rows appended while files are being merged stay.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class FileListTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def files(self) -> list[str]:
        """The files that make up the table now."""
        if not self._fs.exists(self._hadoop_path(f"{self.path}/_changes")):
            return []
        changes = self.spark.read.schema("add array<string>, remove array<string>").json(f"{self.path}/_changes").collect()
        return sorted({f for c in changes for f in c.add} - {f for c in changes for f in c.remove})

    def read(self) -> DataFrame:
        return self.read_files(self.files())

    def read_files(self, files: Iterable[str]) -> DataFrame:
        """Rows of some files, listed or not."""
        files = sorted(files)
        return self.spark.read.schema(self.schema).parquet(*files) if files else self.spark.createDataFrame([], self.schema)

    def write(self, rows: DataFrame, *partition_by: str) -> list[str]:
        """Write files that readers don't see yet; ``partition_by`` columns only decide which rows share a file."""
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(folder)
        found = self._fs.globStatus(self._hadoop_path(f"{folder}/{'*/' * len(partition_by)}*.parquet")) or []
        return [status.getPath().toString() for status in found]

    def write_by(self, rows: DataFrame, layout: dict[str, str]) -> list[str]:
        """Like :meth:`write`, with rows whose ``layout`` expressions (names and SQL) are equal in files of their own.

        That is one file, or several of a size that one task can sort in memory.
        """
        return self.write(rows.withColumns({name: F.expr(sql) for name, sql in layout.items()}).hint("rebalance", *layout), *layout)

    def change(self, add: Iterable[str], remove: Iterable[str] = ()) -> None:
        """Add and remove files in one step."""
        name = f"{uuid.uuid4().hex}.json"
        aside, target = (self._hadoop_path(f"{self.path}/{folder}/{name}") for folder in ("_written", "_changes"))
        out = self._fs.create(aside)
        out.write(bytearray(json.dumps({"add": list(add), "remove": list(remove)}).encode()))
        out.close()
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(aside, target):
            raise OSError(f"could not write {target}")

    def replace_rows(self, keys: DataFrame, rows: DataFrame, layout: dict[str, str], gate: Callable[[DataFrame], None] | None = None) -> None:
        """Take out the rows whose key is in ``keys`` and put in ``rows``, all in one step.

        Only files that hold such a key are written anew, so the cost follows the change if
        ``layout``, which decides what shares a file, keeps together what changes together.
        ``gate`` gets the table as it would be and raises to leave it as it is.  NULL keys match NULL keys.
        """
        same = lambda table: reduce(and_, [table[c].eqNullSafe(keys[c]) for c in keys.columns])
        listed = self.files()
        current = self.read_files(listed)
        places = current.select(*keys.columns, F.col("_metadata.file_path").alias("_file")) if listed else current.withColumn("_file", F.lit(""))
        touched = {r[0] for r in places.join(keys, same(places), "left_semi").select("_file").distinct().collect()}  # one row per file
        old = self.read_files(touched)
        merged = old.join(keys, same(old), "left_anti").unionByName(rows.select(*old.columns))
        written = self.write_by(merged, layout)
        if gate:
            gate(self.read_files((set(listed) - touched) | set(written)))
        self.change(written, touched)

    def delete_unlisted(self, files: Iterable[str]) -> None:
        """Delete files that this table wrote and no longer lists."""
        kept = set(self.files())
        for file in files:
            if file not in kept and file.startswith(self._fs.makeQualified(self._hadoop_path(f"{self.path}/data")).toString()):
                self._fs.delete(self._hadoop_path(file), False)
