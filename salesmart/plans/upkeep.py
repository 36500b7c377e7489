"""Table upkeep: merge the many small files that daily loads leave in the order history."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.sources.file_list import FileListTable
from salesmart.sources.store import unsorted_files

TARGET_BYTES = 128 * 1024 * 1024
REPORT_SCHEMA = "load_month date, rows bigint, files_before bigint, files_after bigint"


def _file_sizes(rows: DataFrame) -> list:
    """Rows per file and load month, with the size of the file: one small row per file to the driver."""
    month = F.trunc(F.to_date(F.to_utc_timestamp("_ingested_at", F.current_timezone())), "month")
    described = rows.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"), month.alias("month"))
    return described.groupBy("file", "bytes", "month").agg(F.count(F.lit(1)).alias("rows")).collect()


def compact_history(table: FileListTable, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge small files of a load history, by the UTC month of ``_ingested_at``.

    A month is touched if two or more of its files are smaller than half the target, or if a file
    spans months; its large files stay.  New files hold one month each.  Row counts are compared
    before the new files take the place of the old ones in one step, and only then are the old
    ones deleted.  Loads appended meanwhile stay, and a second run finds nothing to do.
    Returns one row per month: ``load_month``, ``rows``, ``files_before``, ``files_after``.
    """
    listed = table.read()
    if not table.files():
        return table.spark.createDataFrame([], REPORT_SCHEMA)
    found = _file_sizes(listed)
    months_of, by_month, rows_of = defaultdict(set), defaultdict(list), defaultdict(int)
    for f in found:
        months_of[f.file].add(f.month)
        by_month[f.month].append(f)
        rows_of[f.file] += f.rows
    small = lambda f: f.bytes < target_bytes / 2
    replaced = {f.file for files in by_month.values() if sum(map(small, files)) > 1 for f in files if small(f)}
    replaced |= {file for file, months in months_of.items() if len(months) > 1}

    after = {month: [f for f in files if f.file not in replaced] for month, files in by_month.items()}
    if replaced:
        old = defaultdict(lambda: [0, 0])  # month: rows, bytes
        for f in found:
            if f.file in replaced:
                old[f.month][0] += f.rows
                old[f.month][1] += f.bytes * f.rows // rows_of[f.file]
        n_files = F.create_map(*[F.lit(x) for month, (_, size) in old.items() for x in (month, max(1, round(size / target_bytes)))])
        rows = table.read_files(replaced)
        month = F.trunc(F.to_date(F.to_utc_timestamp("_ingested_at", F.current_timezone())), "month")
        rows = rows.withColumn("_month", month).withColumn("_file", F.pmod(F.xxhash64(*rows.columns), n_files[F.col("_month")]))
        with unsorted_files(table.spark):  # a sort would hold a whole file in memory
            written = table.write(rows.repartition("_month", "_file"), "_month", "_file")
        new = _file_sizes(table.read_files(written))
        counts = defaultdict(int)
        for f in new:
            counts[f.month] += f.rows
            after[f.month].append(f)
        if counts != {month: rows for month, (rows, _) in old.items()}:
            raise ValueError("merged files don't hold the rows of the files they replace; nothing was changed")
        table.change(written, replaced)
        table.delete_unlisted(replaced)
    report = [(month, sum(f.rows for f in files), len(files), len(after[month])) for month, files in sorted(by_month.items())]
    return table.spark.createDataFrame(report, REPORT_SCHEMA)
