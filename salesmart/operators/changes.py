"""Table changes on immutable files: upsert, conditional update and delete, time travel.

Each function returns the new table contents as a DataFrame; the caller
writes it as a new version (never over the table it reads from).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.timeutil import utc_timestamp


def upsert(current: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``current`` whose key is not among ``changes``, plus all change rows.

    ``changes`` must already hold one row per key.  Merging the same changes
    twice gives the same result.
    """
    change_keys = changes.select(*keys)
    kept = current.join(change_keys, list(keys), "left_anti")
    return kept.unionByName(changes.select(*current.columns))


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows for which ``condition`` is false or unknown (NULL keeps the row)."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def deleted_rows(df: DataFrame, condition: Column) -> DataFrame:
    """The complement of :func:`delete_where`: rows for which ``condition`` is true."""
    return df.where(F.coalesce(condition, F.lit(False)))


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Apply ``assignments`` to rows where ``condition`` is true; other rows are unchanged.

    All assignments see the row's values from before the update.
    """
    hit = F.coalesce(condition, F.lit(False))
    cols = []
    for name in df.columns:
        if name in assignments:
            new = assignments[name]
            cols.append(F.when(hit, new.cast(df.schema[name].dataType)).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def loaded_by(history: DataFrame, moment: str | datetime) -> DataFrame:
    """History rows ingested at or before ``moment`` (UTC)."""
    return history.where(F.col("_ingested_at") <= utc_timestamp(moment))


def loaded_before(history: DataFrame, moment: str | datetime) -> DataFrame:
    return history.where(F.col("_ingested_at") < utc_timestamp(moment))


def loaded_from(history: DataFrame, moment: str | datetime) -> DataFrame:
    return history.where(F.col("_ingested_at") >= utc_timestamp(moment))


def _fingerprint(columns: Sequence[str]) -> Column:
    """128 bits that tell rows apart, NULLs included."""
    values = [*columns, *[F.isnull(c) for c in columns]]
    return F.struct(F.xxhash64(F.lit(0), *values), F.xxhash64(F.lit(1), *values))


def table_changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row that compares two versions of a table with unique ``keys`` (NULL equals NULL).

    ``rows_before``, ``rows_after``; ``inserted`` and ``removed``, keys present on one side
    only; ``changed``, keys present on both whose other columns differ.  Only keys and
    fingerprints are shuffled.
    """
    others = [c for c in after.columns if c not in keys]
    side = lambda df, name: df.select(*keys, _fingerprint(others).alias("print"), F.lit(True).alias("there")).alias(name)
    same_key = F.lit(True)
    for key in keys:
        same_key = same_key & F.col(f"b.{key}").eqNullSafe(F.col(f"a.{key}"))
    both = side(before, "b").join(side(after, "a"), same_key, "full")
    was, is_ = F.col("b.there").isNotNull(), F.col("a.there").isNotNull()
    return both.agg(
        F.count_if(was).alias("rows_before"),
        F.count_if(is_).alias("rows_after"),
        F.count_if(~was).alias("inserted"),
        F.count_if(~is_).alias("removed"),
        F.count_if(was & is_ & (F.col("b.print") != F.col("a.print"))).alias("changed"),
    )
