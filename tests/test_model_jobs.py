"""The robust fit, sketches of returning customers, the overall gate and the deduplicating stream, on made-up lines."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import checks, drift, model, retention, robust
from ledgerlens.streaming import jobs

COMPLETE = "country string, price double, quantity long"


def made_up_sales(draw: random.Random) -> list[tuple]:
    """Small orders, a market that only orders in bulk, one with a single line and a few enormous quantities."""
    rows = [("A", price := round(draw.uniform(0.5, 20), 2), int(40 - price + draw.gauss(0, 5))) for _ in range(300)]
    rows += [("B", round(draw.uniform(0.5, 20), 2), draw.choice([100, 900, 5000, 20_000])) for _ in range(40)]
    return rows + [("C", 3.0, 7)] + [("A", 2.0, 80_000), ("A", 9000.0, 1), ("A", 5.0, -74_000)]


def test_robust_fit_has_no_better_neighbour(spark):
    rows = made_up_sales(random.Random(1))
    fit = {row.country: row for row in robust.robust_fit(spark.createDataFrame(rows, COMPLETE)).collect()}
    assert {name: row.rows for name, row in fit.items()} == {"A": 303, "B": 40, "C": 1}
    price, quantity = (np.array([row[at] for row in rows], float) for at in (1, 2))
    error = quantity - [fit[row[0]].level for row in rows] - fit["A"].slope * price
    # The loss is convex, so it is least where its slopes in all directions are 0.
    pull = error / np.sqrt(1 + (error / 10) ** 2)
    for name in fit:
        assert abs(pull[[row[0] == name for row in rows]].sum()) < 1e-5
    assert abs((pull * price).sum()) < 1e-3

    moved = spark.createDataFrame([(country, price, quantity + 1000) for country, price, quantity in rows], COMPLETE)
    for row in robust.robust_fit(moved).collect():
        assert row.level == pytest.approx(fit[row.country].level + 1000, rel=1e-6)
        assert row.slope == pytest.approx(fit[row.country].slope, rel=1e-5)


def test_fits_of_few_lines(spark):
    one_price = spark.createDataFrame([("A", 2.0, 4), ("A", 2.0, 6), ("B", 5.0, 9)], COMPLETE)
    assert {row.country: (round(row.level, 6), row.slope) for row in robust.robust_fit(one_price).collect()} == {
        "A": (5.0, 0.0), "B": (9.0, 0.0)}
    assert robust.robust_fit(one_price.limit(0)).count() == 0
    assert model.iterative_fit(one_price.limit(0)).count() == 0
    single = spark.createDataFrame([("A", float(price), 20 - 2 * price) for price in range(9)], COMPLETE)
    [row] = model.iterative_fit(single).collect()
    assert row.country == "A" and row.level == pytest.approx(20) and row.slope == pytest.approx(-2)


def test_returning_customers_keep_their_error(spark):
    rows = [(f"{customer}{suffix}", dt.datetime(2010, month, 1)) for month, customers in ((1, range(4000)), (2, range(3000, 9000)))
            for customer in customers for suffix in ("", ".0")]
    lines = spark.createDataFrame(rows, "customer_id string, invoice_date timestamp_ntz")
    assert retention.returning_customers(lines).collect() == [("2010-01", "2010-02", 4000, 1000)]
    [rough] = retention.returning_customers(lines, sketch_bits=11).collect()
    assert abs(rough.customers - 4000) < 0.08 * 9000 and abs(rough.returning - 1000) < 0.08 * 9000


def test_distribution_drift_without_prices(spark):
    kind = "price double, invoice_date timestamp_ntz"
    january, march = dt.datetime(2010, 1, 5), dt.datetime(2010, 3, 5)
    found = drift.distribution_drift(spark.createDataFrame([(1.0, january), (2.0, january), (2.0, march), (None, None)], kind))
    assert {tuple(row) for row in found.collect()} == {
        ("2010-01", 2, 0.0, False), ("2010-03", 1, 0.5, True), (None, 0, None, False)}
    alone = drift.distribution_drift(spark.createDataFrame([(2.0, march)], kind)).collect()
    assert [tuple(row) for row in alone] == [("2010-03", 1, None, False)]


def test_gate_passes_only_if_every_check_does(spark):
    def verdict(*passed):
        return tuple(checks.gate(spark.createDataFrame([(f"check{at}", ok) for at, ok in enumerate(passed)],
                                                       "check_name string, passed boolean")).first())

    assert verdict(True, True, True) == (True, 3, [])
    assert verdict(False, True, False) == (False, 3, ["check0", "check2"])


def test_stream_appends_each_row_once_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in jobs.LINE_SCHEMA)
    old, new = dt.datetime(2009, 1, 1), dt.datetime(2012, 1, 1)

    def line(row: int, landed: dt.datetime) -> tuple:
        return "f", "s", row, "1", "x", None, 3, None, 1.0, None, "A", landed

    # The second landing repeats a row of the first and holds rows far older than anything before.
    for landing in ([line(1, new), line(2, new), line(2, new)], [line(1, new), line(3, old), line(4, old), line(4, old)]):
        spark.createDataFrame(landing, schema).repartition(2).write.mode("append").parquet(f"{base}/landing")
        stream = jobs.landed(spark, f"{base}/landing", jobs.LINE_SCHEMA, files_per_trigger=1)
        jobs.start_deduplicated_lines(stream, f"{base}/out", f"{base}/progress", available_now=True).awaitTermination()
    rows = jobs.read_appended(spark, f"{base}/out")
    assert rows.columns == jobs.LINE_SCHEMA.names
    assert sorted(row.row_number for row in rows.collect()) == [1, 2, 3, 4]
    assert rows.where(F.col("received_at") < F.lit(new)).count() == 2
