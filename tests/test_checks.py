"""Check semantics on made-up edge rows, and the counted form of the report."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.operators import checks

SCHEMA = ("invoice string, description string, quantity bigint, invoice_date timestamp_ntz, price double, "
          "country string, source_file string")
D = dt.datetime(2010, 1, 5, 9, 0)
EDGE = [  # made-up lines that exercise nulls, NaN, prefixes and white space
    (None, "A", 1, D, 1.0, "United Kingdom", "f"),
    ("c1", None, None, D, float("nan"), "\tUnited Kingdom ", "f"),
    ("C2", "B", -1, D, 2.0, "Unspecified ", "f"),
    ("C3", "B", 3, None, None, None, "g"),
    ("A4", "", 2, None, 0.0, "EIRE", "g"),
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE, SCHEMA)


def _by_name(df):
    return {r["check_name"]: r for r in df.collect()}


def test_edge_semantics(edge):
    r = _by_name(checks.report(edge))
    assert r["description_null_rate"]["observed"] == pytest.approx(1 / 3)
    assert r["price_not_null"]["observed"] == 1.0
    assert r["price_positive_rate"]["observed"] == pytest.approx(1 / 3)
    assert r["dominant_category_share"]["observed"] == pytest.approx(2 / 3)
    assert r["cancelled_negative_quantity"]["observed"] == 0.5
    assert r["required_categories"]["observed"] == 2.0
    assert r["price_median_range"]["observed"] == 0.5
    assert r["invoice_date_not_null"]["observed"] == 1.0
    assert len(r) == 17


def test_empty_segments(spark):
    empty = spark.createDataFrame([], SCHEMA)
    r = _by_name(checks.report(empty))
    assert r["quantity_not_null"]["passed"] and r["price_not_null"]["passed"]
    assert not r["price_positive_rate"]["passed"] and r["price_positive_rate"]["observed"] is None
    assert not r["cancelled_prefix_rate"]["passed"]
    assert checks.monthly_share_drift(empty).count() == 0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_counted_report_equals_report(spark, data_root, which):
    lines = spark.read.parquet(f"{data_root}/{which}/invoice_lines.parquet")
    counted = checks.check_counts(checks.check_projection(lines))
    assert counted.count() < lines.count()
    plain = _by_name(checks.report(lines))
    weighted = _by_name(checks.report(counted, weight="copies"))
    for name, row in plain.items():
        assert weighted[name]["passed"] == row["passed"], name
        assert weighted[name]["observed"] == pytest.approx(row["observed"], rel=1e-12, abs=1e-12), name
