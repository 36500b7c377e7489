"""Shared helpers: reading tables, tables written between steps, word patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.session import run_folder

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Lets Spark delete the shuffle files of a query when it ends, and not only when the driver collects its garbage.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and read it back.

    This cuts the lineage: a lost executor costs a re-read of finished files.
    The folder is removed when the application ends.
    """
    return StagedTable(df, name).rows


class StagedTable:
    """A table written once to the shared working folder, for a caller that can say when it is done with it."""

    def __init__(self, df: DataFrame, name: str, compression: str = "snappy"):
        spark = df.sparkSession
        folder = run_folder(spark, f"llm-{name}")
        before = spark.conf.get(_DROP_SHUFFLES, None)
        spark.conf.set(_DROP_SHUFFLES, "true")
        try:
            df.write.option("compression", compression).parquet(folder)
        finally:
            spark.conf.unset(_DROP_SHUFFLES) if before is None else spark.conf.set(_DROP_SHUFFLES, before)
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        self._files = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._files.deleteOnExit(self._path)
        self.rows = spark.read.schema(df.schema).parquet(folder)

    def remove(self) -> None:
        """Delete the files written here; ``rows`` can't be read any more."""
        self._files.delete(self._path, True)
