"""Merging small history files.  All orders here are made up for the tests."""

import os
from datetime import datetime, timedelta, timezone

import pytest

from salesmart.plans.upkeep import compact_history
from salesmart.sources.file_list import FileListTable
from tests.fixtures import ORDER_LOG_SCHEMA

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def _load(spark, i, n=20):
    when = datetime(2025, 7, 1, 23, 30, tzinfo=timezone.utc) + timedelta(days=8 * i)
    row = (str(i), "1", "1", "1", "1.00", None, when, f"orders_{i}.csv")
    return spark.createDataFrame([row] * 2 + [(f"{i}-{k}", *row[1:]) for k in range(n)], ORDER_LOG_SCHEMA).coalesce(1)


@pytest.fixture()
def table(spark, scratch):
    history = FileListTable(spark, f"{scratch}/history", ORDER_LOG_SCHEMA)
    for i in range(9):
        history.change(history.write(_load(spark, i)))
    return history


def _rows(table):
    return sorted(map(tuple, table.read().collect()), key=repr)


def test_months_are_merged_once_and_rows_stay(table):
    before, old_files = _rows(table), table.files()
    report = [tuple(r)[1:] for r in compact_history(table).collect()]
    assert report == [(88, 4, 1), (88, 4, 1), (22, 1, 1)]
    assert _rows(table) == before and len(table.files()) == 3
    gone = [f for f in old_files if f not in table.files()]
    assert len(gone) == 8 and not any(os.path.exists(f.replace("file:", "", 1)) for f in gone)
    kept = table.files()
    assert [tuple(r)[1:] for r in compact_history(table).collect()] == [(88, 1, 1), (88, 1, 1), (22, 1, 1)]
    assert table.files() == kept


def test_loads_appended_meanwhile_stay(spark, table, monkeypatch):
    before, write = _rows(table), table.write

    def write_and_land(*args):
        written = write(*args)
        monkeypatch.setattr(table, "write", write)
        table.change(write(_load(spark, 2, 5)))
        return written

    monkeypatch.setattr(table, "write", write_and_land)
    compact_history(table)
    assert _rows(table) == sorted(before + [tuple(r) for r in _load(spark, 2, 5).collect()], key=repr)


def test_lost_rows_stop_the_switch(table, monkeypatch):
    before, write = _rows(table), table.write
    monkeypatch.setattr(table, "write", lambda rows, *by: write(rows.where("order_id != '3'"), *by))
    with pytest.raises(ValueError, match="nothing was changed"):
        compact_history(table)
    assert _rows(table) == before


def test_merging_does_not_sort_whole_files(spark, table, monkeypatch):
    """A sort holds all rows of a merged file in the memory of one task."""
    write, seen = table.write, []
    monkeypatch.setattr(table, "write", lambda rows, *by: seen.append(("Sort" in rows._jdf.queryExecution().toString(), spark.conf.get(OPEN_FILES))) or write(rows, *by))
    compact_history(table)
    assert [(sort, int(n) > 0) for sort, n in seen] == [(False, True)] and spark.conf.get(OPEN_FILES) == "0"


def test_large_months_keep_files_near_the_target_and_mixed_files_are_split(spark, scratch):
    history = FileListTable(spark, f"{scratch}/history", ORDER_LOG_SCHEMA)
    for i in (0, 1, 2):
        history.change(history.write(_load(spark, i, 4000)))
    history.change(history.write(_load(spark, 3, 50).unionByName(_load(spark, 4, 50)).coalesce(1)))
    size = max(os.path.getsize(f.replace("file:", "", 1)) for f in history.files())
    report = {r.load_month.month: (r.rows, r.files_before) for r in compact_history(history, int(size * 2.5)).collect()}
    assert report == {7: (3 * 4002 + 52, 4), 8: (52, 1)}
    sizes = [os.path.getsize(f.replace("file:", "", 1)) for f in history.files()]
    assert len(sizes) <= 3
    assert compact_history(FileListTable(spark, f"{scratch}/none", ORDER_LOG_SCHEMA)).collect() == []


def test_replacing_rows_touches_only_their_files(spark, scratch):
    rows = [(i, i % 3 if i % 4 else None) for i in range(12)]
    table = FileListTable(spark, f"{scratch}/t", "id long, part long")
    table.change(table.write_by(spark.createDataFrame(rows, "id long, part long"), {"_part": "part"}))
    before, changed = set(table.files()), [(1, 2), (99, None)]
    new = spark.createDataFrame(changed, "id long, part long")
    with pytest.raises(ValueError, match="made-up"):
        table.replace_rows(new.select("id"), new, {"_part": "part"}, lambda df: (_ for _ in ()).throw(ValueError("made-up")))
    assert set(table.files()) == before
    table.replace_rows(new.select("id"), new, {"_part": "part"}, lambda df: None if df.count() == 13 else 1 / 0)
    assert _rows(table) == sorted([r for r in rows if r[0] != 1] + changed, key=repr)
    assert len(before & set(table.files())) == 3  # only the file that held id 1 is gone
    gone = spark.createDataFrame([(None,)], "part long")
    table.replace_rows(gone, spark.createDataFrame([], "id long, part long"), {"_part": "part"})
    assert all(r[1] is not None for r in _rows(table))


def test_rows_of_one_month_are_written_by_several_tasks(spark, scratch):
    """A table of millions of rows a month must not pass through one task per month."""
    size, rows = "spark.sql.adaptive.advisoryPartitionSizeInBytes", spark.range(0, 40000, 1, 4).selectExpr("id", "id % 2 part")
    table, before = FileListTable(spark, f"{scratch}/t", "id long, part long"), spark.conf.get(size)
    spark.conf.set(size, "50k")
    try:
        table.change(table.write_by(rows, {"_part": "part"}))
    finally:
        spark.conf.set(size, before)
    per_file = table.read().selectExpr("_metadata.file_path f", "part").groupBy("f").agg({"*": "count", "part": "max"}).collect()
    assert len(per_file) > 2 and max(r["count(1)"] for r in per_file) < 20000
    assert sorted(map(tuple, table.read().collect())) == [(i, i % 2) for i in range(40000)]
