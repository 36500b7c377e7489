"""Load audits and profiles.  The order lines here are made up for the tests, dirty on purpose."""

from datetime import datetime, timezone

from salesmart.sources.raw import ORDER_COLUMNS
from salesmart.operators import history as H
from tests import fixtures

T1 = datetime(2025, 7, 2, 2, tzinfo=timezone.utc)
T2 = datetime(2025, 7, 3, 2, tzinfo=timezone.utc)

ROWS = [
    ("1", "1", "1", "1", "10.00", "2025-07-01 10:00:00", T1, "a.csv"),
    ("1", "1", "1", "1", "10.00", "2025-07-01 10:00:00", T1, "a.csv"),
    (" 1", "1", "1", "2", "10.00", "2025-07-01 10:00:00", T2, "b.csv"),
    ("2", "guest", "", " ", "n/a", "yesterday", T1, "a.csv"),
    (None, None, None, None, None, None, T2, "b.csv"),
    ("", "1", "SKU?", "3000000000", "1,299.00", "2025-13-01 10:00:00", T2, "b.csv"),
    ("3", "1", "1", "1", "10.00", "2025-06-01", T2, "b.csv"),
]


def _brute_profile(rows, index, parser_name):
    texts = [r[index] for r in rows]
    parse = {"long": _py_long, "int": _py_int, "dec": _py_dec, "ts": _py_ts}[parser_name]
    non_null = [t for t in texts if t is not None]
    blank = [t for t in non_null if t.strip() == ""]
    unparsable = [t for t in non_null if t.strip() != "" and parse(t) is None]
    return (len(texts), len(texts) - len(non_null), len(blank), len(unparsable), len(set(non_null)), min(non_null), max(non_null))


def _py_long(t):
    import re

    t = t.strip()
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    v = int(t.split(".")[0])
    return v if -(2**63) <= v < 2**63 else None


def _py_int(t):
    v = _py_long(t)
    return v if v is not None and -(2**31) <= v < 2**31 else None


def _py_dec(t):
    import re

    return float(t) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t.strip()) else None


def _py_ts(t):
    import re

    t = t.strip()
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\.[0-9]+)?)?", t)
    if not m:
        return None
    try:
        return datetime(int(m[1]), int(m[2]), int(m[3]), int(m[4] or 0), int(m[5] or 0), int(m[6] or 0))
    except ValueError:
        return None


def test_column_profile_matches_brute_force(spark):
    log = fixtures.order_log(spark, ROWS)
    got = {r.column_name: tuple(r)[1:] for r in H.column_profile(log, H.ORDER_PARSERS).collect()}
    kinds = ["long", "long", "long", "int", "dec", "ts"]
    for i, (name, kind) in enumerate(zip(H.ORDER_PARSERS, kinds)):
        assert got[name] == _brute_profile(ROWS, i, kind), name


def test_quarantine_reasons(spark):
    log = fixtures.order_log(spark, ROWS)
    got = sorted(((r.order_id, tuple(r.reasons)) for r in H.quarantine_reasons(log).collect()), key=repr)
    assert got == sorted([
        ("2", ("customer_id_invalid", "order_ts_invalid", "unit_price_invalid")),
        (None, ("order_id_missing",)),
        ("", ("order_id_missing", "order_ts_invalid", "product_id_invalid", "quantity_invalid", "unit_price_invalid")),
    ], key=repr)


def test_duplicate_versions_and_load_summary(spark):
    log = fixtures.order_log(spark, ROWS)
    dup = {r.order_id: (r.rows, r.loads, r.distinct_versions, r.changed) for r in H.duplicate_versions(log).collect()}
    assert dup == {1: (3, 2, 2, True)}
    summary = {r.source_file: (r.rows, r.distinct_rows, r.distinct_keys, r.null_keys, r.retry) for r in H.load_summary(log, "orders", ORDER_COLUMNS).collect()}
    assert summary == {"a.csv": (3, 2, 2, 0, False), "b.csv": (4, 4, 3, 1, False)}


def test_late_arrivals(spark):
    log = fixtures.order_log(spark, ROWS)
    got = {r.order_id: round(r.lateness_hours, 2) for r in H.late_arriving_orders(log, 48.0).collect()}
    assert got == {3: 770.0}
