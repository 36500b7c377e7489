from datetime import date, datetime, timezone

from salesmart.operators import conform as C
from salesmart.operators import metrics as M
from tests import fixtures


def _t(m, d):
    return datetime(2025, m, d, 2, tzinfo=timezone.utc)


def test_price_vs_catalogue_uses_the_version_in_force(spark):
    versions = spark.createDataFrame(
        [(1, "P", "Apparel", 100.0, _t(7, 1), _t(8, 1), False), (1, "P", "Apparel", 80.0, _t(8, 1), None, True)],
        "product_id long, product_name string, category string, base_price double, valid_from timestamp, valid_to timestamp, is_current boolean",
    )
    rows = [
        ("1", "1", "1", "1", "90.00", "2025-07-15 10:00:00", _t(7, 16), "a"),
        ("2", "1", "1", "1", "90.00", "2025-08-15 10:00:00", _t(8, 16), "a"),
        ("3", "1", "1", "1", "90.00", "2025-08-15 10:00:00", _t(8, 16), "a"),
        ("4", "1", "1", "1", "90.00", "2025-06-15 10:00:00", _t(8, 16), "a"),
        ("5", "1", "2", "1", "90.00", "2025-06-15 10:00:00", _t(8, 16), "a"),
    ]
    orders = C.conform_orders(fixtures.order_log(spark, rows))
    got = {r.product_id: tuple(r)[1:] for r in M.price_vs_catalogue(orders, versions).collect()}
    assert got[1][:5] == (4, 3, 90.0, 86.67, 1) and abs(got[1][5] - 100 / 3) < 1e-9
    assert got[2] == (1, 0, None, None, 0, None)


def test_cohort_retention(spark):
    rows = [
        ("1", "1", "1", "1", "10.00", "2025-07-01", _t(7, 2), "a"),
        ("2", "1", "1", "1", "10.00", "2025-08-03", _t(8, 4), "a"),
        ("3", "1", "1", "1", "10.00", "2025-08-04", _t(8, 5), "a"),
        ("4", "2", "1", "1", "10.00", "2025-07-09", _t(7, 10), "a"),
        ("5", "3", "1", "1", "10.00", "2025-08-09", _t(8, 10), "a"),
    ]
    got = {(r.cohort_month, r.activity_month): (r.months_since_first, r.cohort_customers, r.active_customers, r.retention_pct)
           for r in M.monthly_cohort_retention(C.conform_orders(fixtures.order_log(spark, rows))).collect()}
    assert got == {
        (date(2025, 7, 1), date(2025, 7, 1)): (0, 2, 2, 100.0),
        (date(2025, 7, 1), date(2025, 8, 1)): (1, 2, 1, 50.0),
        (date(2025, 8, 1), date(2025, 8, 1)): (0, 1, 1, 100.0),
    }
