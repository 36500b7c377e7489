"""Declarative data-quality checks that compile to small report DataFrames.

Every check is an aggregate over the checked table; row-level checks on one
table are fused into a single ``agg`` (one scan) and unpivoted with
``inline`` into one report row per (dataset, check, target).  Only the
report, a handful of rows, ever reaches the driver: :func:`enforce` collects
it, and raises one :class:`DataQualityError` naming every failed check, so a
caller can evaluate all gates before anything downstream is written.

Semantics shared by all checks:

* limits are inclusive (a value equal to the threshold passes);
* an empty table fails ``not_empty`` and ``null_share`` but passes the others;
* NULL values pass range, positive and accepted-value checks;
* NULL keys are equal to each other for uniqueness, and are orphans for
  referential integrity.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.timeutil import hours_between, utc_timestamp

REPORT_COLUMNS = ("dataset", "check", "target", "observed", "threshold", "passed")
REPORT_SCHEMA = "dataset string, check string, target string, observed double, threshold double, passed boolean"


class DataQualityError(Exception):
    """Raised by a gate when one or more checks failed."""

    def __init__(self, failed: Sequence[str]):
        self.failed = list(failed)
        super().__init__("data-quality checks failed: " + "; ".join(self.failed))


def _report_row(dataset: str, check: str, target: str, observed: Column, threshold: float | None, passed: Column) -> Column:
    return F.struct(
        F.lit(dataset).alias("dataset"),
        F.lit(check).alias("check"),
        F.lit(target).alias("target"),
        observed.cast("double").alias("observed"),
        F.lit(threshold).cast("double").alias("threshold"),
        passed.alias("passed"),
    )


def _unpivot(agg: DataFrame, rows: list[Column]) -> DataFrame:
    return agg.select(F.inline(F.array(*rows))).select(*REPORT_COLUMNS)


# ---------------------------------------------------------------- row counts

def not_empty(df: DataFrame, dataset: str) -> DataFrame:
    """Report: observed = row count; fails when the table has no rows."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"))
    rows = F.col("_rows")
    return _unpivot(agg, [_report_row(dataset, "not_empty", "*", rows, None, rows > 0)])


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: (dataset, rows, passed = rows > 0)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("passed", F.col("rows") > 0)


# ------------------------------------------------------------------ NULLs

def null_counts(df: DataFrame, columns: Sequence[str], dataset: str, limit_pct: float) -> DataFrame:
    """Per column: rows, NULL rows, NULL share in percent and whether it is within the limit.

    ``null_pct = (nulls / rows) * 100`` in that order; NULL for an empty
    table, which fails.  Empty strings and NaN are not NULL.
    """
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    rows = F.col("_rows")
    entries = []
    for i, c in enumerate(columns):
        nulls = F.col(f"_n{i}")
        pct = F.when(rows > 0, nulls.cast("double") / rows.cast("double") * F.lit(100.0))
        entries.append(
            F.struct(
                F.lit(dataset).alias("dataset"),
                F.lit(c).alias("column_name"),
                rows.alias("rows"),
                nulls.alias("nulls"),
                pct.alias("null_pct"),
                F.lit(float(limit_pct)).alias("limit_pct"),
                ((rows > 0) & (pct <= F.lit(float(limit_pct)))).alias("passed"),
            )
        )
    return agg.select(F.inline(F.array(*entries)))


def null_share(df: DataFrame, columns: Sequence[str], dataset: str, limit_pct: float) -> DataFrame:
    """Gate report form of :func:`null_counts`."""
    counts = null_counts(df, columns, dataset, limit_pct)
    return counts.select(
        "dataset",
        F.lit("null_share").alias("check"),
        F.col("column_name").alias("target"),
        F.col("null_pct").alias("observed"),
        F.col("limit_pct").alias("threshold"),
        "passed",
    )


def null_share_of_totals(totals: DataFrame, columns: Sequence[str], dataset: str, limit_pct: float) -> DataFrame:
    """:func:`null_share` of a table from one row of kept totals: ``rows`` and, per column, ``null_<column>``."""
    rows = F.col("rows")
    entries = []
    for c in columns:
        pct = F.when(rows > 0, F.col(f"null_{c}").cast("double") / rows.cast("double") * F.lit(100.0))
        entries.append(_report_row(dataset, "null_share", c, pct, limit_pct, (rows > 0) & (pct <= F.lit(float(limit_pct)))))
    return _unpivot(totals, entries)


# ------------------------------------------------------------- uniqueness

def key_counts(df: DataFrame, keys: Sequence[str], dataset: str) -> DataFrame:
    """Rows, distinct key tuples (NULL equal to NULL) and surplus rows for a key."""
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*[F.col(k) for k in keys])).alias("distinct_keys"),
    )
    return agg.select(
        F.lit(dataset).alias("dataset"),
        F.array(*[F.lit(k) for k in keys]).alias("keys"),
        "rows",
        "distinct_keys",
        (F.col("rows") - F.col("distinct_keys")).alias("surplus"),
        (F.col("rows") == F.col("distinct_keys")).alias("passed"),
    )


def unique(df: DataFrame, keys: Sequence[str], dataset: str, threshold: float = 0.0) -> DataFrame:
    """Gate report: observed = surplus rows over distinct key tuples."""
    counts = key_counts(df, keys, dataset)
    return counts.select(
        "dataset",
        F.lit("unique").alias("check"),
        F.lit(",".join(keys)).alias("target"),
        F.col("surplus").cast("double").alias("observed"),
        F.lit(float(threshold)).alias("threshold"),
        (F.col("surplus") <= F.lit(threshold)).alias("passed"),
    )


def null_share_and_unique(
    df: DataFrame, columns: Sequence[str], key: str, dataset: str, limit_pct: float, threshold: float = 0.0
) -> DataFrame:
    """:func:`null_share` on ``columns`` and :func:`unique` on ``key`` from a single aggregate.

    One scan computes the row count, the NULL counts and the distinct keys
    (NULL counted as one key), then the report rows are unpivoted from it.
    """
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
        F.count_distinct(key).alias("_distinct"),
        F.max(F.col(key).isNull().cast("int")).alias("_null_key"),
    )
    rows = F.col("_rows")
    entries = []
    for i, c in enumerate(columns):
        pct = F.when(rows > 0, F.col(f"_n{i}").cast("double") / rows.cast("double") * F.lit(100.0))
        entries.append(_report_row(dataset, "null_share", c, pct, limit_pct, (rows > 0) & (pct <= F.lit(float(limit_pct)))))
    surplus = rows - F.col("_distinct") - F.coalesce(F.col("_null_key"), F.lit(0))
    entries.append(_report_row(dataset, "unique", key, surplus, threshold, surplus <= F.lit(threshold)))
    return _unpivot(agg, entries)


# ---------------------------------------------------------------- schemas

def missing_columns(spark: SparkSession, tables: dict[str, DataFrame], expected: dict[str, Sequence[str]]) -> DataFrame:
    """Per table: expected column names that are absent (case-sensitive, order ignored)."""
    rows = []
    for name, df in tables.items():
        present = set(df.columns)
        missing = [c for c in expected[name] if c not in present]
        rows.append((name, missing, not missing))
    return spark.createDataFrame(rows, "dataset string, missing array<string>, passed boolean")


def schema_differences(spark: SparkSession, df: DataFrame, expected: Sequence[tuple[str, str]]) -> DataFrame:
    """Compare a table's columns with expected (name, type) pairs.

    One row per expected column and one per unexpected actual column, with
    status ``ok``, ``missing``, ``type_mismatch`` or ``extra``.
    """
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = []
    for name, type_name in expected:
        have = actual.get(name)
        status = "missing" if have is None else ("ok" if have == type_name else "type_mismatch")
        rows.append((name, type_name, have, status, status == "ok"))
    expected_names = {n for n, _ in expected}
    for name, have in actual.items():
        if name not in expected_names:
            rows.append((name, None, have, "extra", False))
    return spark.createDataFrame(
        rows, "column_name string, expected_type string, actual_type string, status string, passed boolean"
    )


# ------------------------------------------------------------ value checks

def value_range(df: DataFrame, bounds: dict[str, tuple[float, float]], dataset: str) -> DataFrame:
    """Per column: rows below min or above max (inclusive bounds; NULL passes, NaN fails)."""
    items = list(bounds.items())
    agg = df.agg(
        *[
            F.count_if((F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi))).alias(f"_b{i}")
            for i, (c, (lo, hi)) in enumerate(items)
        ]
    )
    entries = [
        F.struct(
            F.lit(dataset).alias("dataset"),
            F.lit(c).alias("column_name"),
            F.lit(float(lo)).alias("min_value"),
            F.lit(float(hi)).alias("max_value"),
            F.col(f"_b{i}").alias("bad_rows"),
            (F.col(f"_b{i}") == 0).alias("passed"),
        )
        for i, (c, (lo, hi)) in enumerate(items)
    ]
    return agg.select(F.inline(F.array(*entries)))


def positive(df: DataFrame, columns: Sequence[str], dataset: str) -> DataFrame:
    """Per column: rows whose value is zero or negative (NULL and NaN pass)."""
    agg = df.agg(*[F.count_if(F.col(c) <= 0).alias(f"_p{i}") for i, c in enumerate(columns)])
    entries = [
        F.struct(
            F.lit(dataset).alias("dataset"),
            F.lit(c).alias("column_name"),
            F.col(f"_p{i}").alias("bad_rows"),
            (F.col(f"_p{i}") == 0).alias("passed"),
        )
        for i, c in enumerate(columns)
    ]
    return agg.select(F.inline(F.array(*entries)))


def accepted_values(df: DataFrame, column: str, accepted: Iterable[str | None], dataset: str) -> DataFrame:
    """Rows with a non-NULL value outside the list, and the distinct offending values.

    Comparison is exact (case-sensitive, no trimming).  A NULL inside the
    accepted list is ignored rather than disabling the check.  Offending
    values are first reduced to one row per value (a distributed shuffle), so
    only the distinct bad values are gathered into the report row.
    """
    allowed = [v for v in accepted if v is not None]
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(allowed))
    per_value = bad.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    agg = per_value.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("bad_rows"),
        F.array_sort(F.collect_list("_value")).alias("bad_values"),
    )
    return agg.select(
        F.lit(dataset).alias("dataset"),
        F.lit(column).alias("column_name"),
        "bad_rows",
        "bad_values",
        (F.col("bad_rows") == 0).alias("passed"),
    )


def orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, parent_name: str) -> DataFrame:
    """Child rows whose key is NULL or matches no parent key.

    The child is first reduced to one row per key value (map-side combined),
    so a hot key costs one row in the anti join.
    """
    per_key = child.groupBy(F.col(child_key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    parent_keys = parent.select(F.col(parent_key).alias("_pkey")).distinct()
    missing = per_key.join(parent_keys, F.col("_key") == F.col("_pkey"), "left_anti")
    agg = missing.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count("_key").alias("distinct_orphan_keys"),
    )
    return agg.select(
        F.lit(child_key).alias("child_column"),
        F.lit(parent_name).alias("parent"),
        "orphan_rows",
        "distinct_orphan_keys",
        (F.col("orphan_rows") == 0).alias("passed"),
    )


def freshness(df: DataFrame, column: str, dataset: str, as_of: str | datetime, max_age_hours: float) -> DataFrame:
    """Newest value of a time column against a maximum age at ``as_of``.

    Date and text columns are cast to timestamps first.  No value at all
    fails; future values pass (negative age).
    """
    latest = F.max(F.col(column).cast("timestamp")).alias("latest")
    agg = df.agg(latest)
    age = hours_between(utc_timestamp(as_of), F.col("latest"))
    return agg.select(
        F.lit(dataset).alias("dataset"),
        F.lit(column).alias("column_name"),
        "latest",
        age.alias("age_hours"),
        F.lit(float(max_age_hours)).alias("max_age_hours"),
        (F.col("latest").isNotNull() & (age <= F.lit(float(max_age_hours)))).alias("passed"),
    )


def reconcile(source_rows: Column, target_rows: Column, dataset: str, threshold_pct: float) -> Column:
    """Report row: |source - target| / source * 100 against a limit; source 0 fails."""
    pct = F.when(source_rows != 0, F.abs(source_rows - target_rows).cast("double") / source_rows.cast("double") * F.lit(100.0))
    return _report_row(dataset, "reconcile", "rows", pct, threshold_pct, (source_rows != 0) & (pct <= F.lit(float(threshold_pct))))


# ------------------------------------------------------------------- gates

def enforce(report: DataFrame) -> list:
    """Collect the report and raise one error naming every failed check."""
    rows = report.collect()
    failed = [f"{r['dataset']}.{r['check']}({r['target']})" for r in rows if not r["passed"]]
    if failed:
        raise DataQualityError(failed)
    return rows


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
