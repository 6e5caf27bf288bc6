"""Model fitting and validation against brute-force computations on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import is_regular
from ledgerlens.operators import model, prepare, split

ROWS = [  # made-up training rows: (file, sheet, row, price, country, quantity)
    ("f1", "Year 2009-2010", 2, 1.0, "A", 10), ("f1", "Year 2009-2010", 3, 2.0, "A", 8),
    ("f1", "Year 2009-2010", 4, 3.0, "B", 30), ("f1", "Year 2009-2010", 4, 3.0, "B", 30),
    ("f1", "Year 2010-2011", 2, 5.0, "B", 20), ("f1", "Year 2010-2011", 3, 0.0, "C", 3),
    ("f2", "Year 2009-2010", 2, 4.0, "A", 1), ("f2", "Year 2009-2010", 3, 2.5, "C", 7),
    ("f2", "Year 2009-2010", 5, 1.5, "A ", 12), ("f2", "Year 2010-2011", 9, 6.0, "B", 2),
]
SCHEMA = "source_file string, source_sheet string, row_number bigint, price double, country string, quantity bigint"


@pytest.fixture(scope="module")
def complete(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _design(rows, vocab):
    x = np.array([[1.0 if r[4] == c else 0.0 for c in vocab] + [r[3]] for r in rows])
    return np.hstack([np.ones((len(rows), 1)), x]), np.array([float(r[5]) for r in rows])


def test_fit_is_minimum_norm_least_squares(complete):
    vocab = sorted({r[4] for r in ROWS})
    X, y = _design(ROWS, vocab)
    beta = np.linalg.lstsq(X, y, rcond=None)[0]
    fit = {r["country"]: r for r in model.fit(complete).collect()}
    for i, c in enumerate(vocab):
        assert fit[c]["intercept"] + fit[c]["effect"] == pytest.approx(beta[0] + beta[1 + i], rel=1e-9)
        assert fit[c]["slope"] == pytest.approx(beta[-1], rel=1e-9)
    levels = [beta[0] + beta[1 + i] for i in range(len(vocab))]
    assert next(iter(fit.values()))["intercept"] == pytest.approx(np.mean(levels), rel=1e-9)
    assert sum(r["effect"] for r in fit.values()) == pytest.approx(0.0, abs=1e-9)


def test_training_r2_matches_residuals(complete):
    coef = {r["country"]: r for r in model.fit(complete).collect()}
    y = np.array([r[5] for r in ROWS], float)
    p = np.array([coef[r[4]]["intercept"] + coef[r[4]]["effect"] + coef[r[4]]["slope"] * r[3] for r in ROWS])
    expected = 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert model.training_r2(complete).collect()[0]["r2"] == pytest.approx(expected, rel=1e-9)


def test_split_positions_and_validation(complete):
    ordered = sorted(ROWS, key=lambda r: (r[0], r[1], r[2]))
    n = len(ordered)
    cut = int(np.floor(n * 0.8))
    got = split.ordered_holdout_split(complete).orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(1, n + 1))
    assert [(r["source_file"], r["source_sheet"], r["row_number"]) for r in got] == [r[:3] for r in ordered]
    assert [r["is_holdout"] for r in got] == [i > cut for i in range(1, n + 1)]
    last = split.last_head_line(complete)
    m = model.split_moments(complete.withColumn("part", split.split_part(complete, last)), last["head_copies"])
    head, holdout = model.part_moments(m, "head"), model.part_moments(m, "holdout")
    v = model.validate(head, holdout, model.fit_from_moments(head)).collect()[0]
    head_rows, test_rows = ordered[:cut], ordered[cut:]
    fit = {r["country"]: r for r in model.fit(complete.sparkSession.createDataFrame(head_rows, SCHEMA)).collect()}
    some = next(iter(fit.values()))
    y = np.array([r[5] for r in test_rows], float)
    p = np.array([some["intercept"] + (fit[r[4]]["effect"] if r[4] in fit else 0.0) + some["slope"] * r[3]
                  for r in test_rows])
    base = np.mean([r[5] for r in head_rows])
    sst = ((y - y.mean()) ** 2).sum()
    assert v["test_rows"] == len(test_rows)
    assert v["model_r2"] == pytest.approx(1 - ((y - p) ** 2).sum() / sst, rel=1e-9)
    assert v["baseline_r2"] == pytest.approx(1 - ((y - base) ** 2).sum() / sst, rel=1e-9)


def test_iterative_fit_agrees_with_closed_form(spark, data_root):
    complete = prepare.complete_cases(spark.read.parquet(f"{data_root}/sf0.001/invoice_lines.parquet"))
    closed = {r["country"]: (r["intercept"] + r["effect"], r["slope"]) for r in model.fit(complete).collect()}
    iterative = {r["country"]: (r["level"], r["slope"]) for r in model.iterative_fit(complete).collect()}
    assert closed.keys() == iterative.keys()
    for c, (level, slope) in closed.items():
        assert iterative[c][0] == pytest.approx(level, rel=1e-4, abs=1e-6)
        assert iterative[c][1] == pytest.approx(slope, rel=1e-4, abs=1e-9)


def test_approx_percentiles_within_rank_error(spark, data_root):
    from ledgerlens.operators import profiles

    lines = spark.read.parquet(f"{data_root}/sf0.01/invoice_lines.parquet")
    got = profiles.approx_price_percentile_profile(lines).collect()[0]
    prices = sorted(r[0] for r in lines.where(is_regular("invoice")).select(
        F.nanvl("price", F.lit(None).cast("double"))).dropna().collect())
    n = len(prices)
    assert got["prices"] == n
    for q, v in ((0.05, got["p05"]), (0.5, got["p50"]), (0.95, got["p95"])):
        lo = prices.index(v) + 1
        hi = n - prices[::-1].index(v)
        assert min(abs(r - q * n) for r in (lo, hi, min(max(q * n, lo), hi))) <= 0.001 * n


def test_prefix_offsets_match_running_sum(spark):
    import random

    rng = random.Random(7)
    sheets = ("Year 2009-2010", "Year 2010-2011")
    rows = [(f"file{f:03d}", s, b, rng.randint(0, 50)) for f in range(40) for s in sheets
            for b in range(rng.randint(1, 4))]
    sizes = spark.createDataFrame(rng.sample(rows, len(rows)),
                                  "source_file string, source_sheet string, _bucket long, _size long")
    got = {tuple(r[:3]): r["_offset"] for r in split.prefix_offsets(
        sizes, ["source_file", "source_sheet", "_bucket"], "_size").collect()}
    running, expected = 0, {}
    for r in sorted(rows):
        expected[r[:3]] = running
        running += r[3]
    assert got == expected


@pytest.mark.parametrize("countries", [["A"], ["A", "B"]])
def test_constant_prices_leave_no_slope_within_countries(spark, countries):
    # Sums of 0.1 are not exact; the noise must not become a slope.
    rows = [("f", "s", i, 0.1, c, q) for c in countries for i, q in enumerate((1, 1, 1, 5, 5, 5, 5, 2, 9, 4))]
    lines = spark.createDataFrame(rows, SCHEMA)
    last = split.last_head_line(lines)
    m = model.split_moments(lines.withColumn("part", split.split_part(lines, last)), last["head_copies"])
    assert all(abs(r["slope"]) < 1e-9 for r in model.fit_from_moments(model.part_moments(m, "head")).collect())


@pytest.mark.parametrize("copies", [[1, 1, 1, 1, 1], [1, 7, 1, 1], [30, 1, 1], [1, 1, 40], [1], []])
@pytest.mark.parametrize("bucket_rows", [1, 3, 1 << 16])
def test_boundary_equals_a_brute_force_split(spark, copies, bucket_rows):
    rows = [("f", "s", i, float(i), "A", i) for i, n in enumerate(copies) for _ in range(n)]
    lines = spark.createDataFrame(rows, SCHEMA)
    cut = int(len(rows) * 0.8)
    last = split.last_head_line(lines, bucket_rows=bucket_rows)
    m = model.split_moments(lines.withColumn("part", split.split_part(lines, last)), last["head_copies"] if last else 0)
    got = {r["part"]: (r["n"], r["my"]) for r in m.collect()}
    parts = {"head": rows[:cut], "holdout": rows[cut:]}
    assert got == {k: (len(v), pytest.approx(sum(r[5] for r in v) / len(v))) for k, v in parts.items() if v}
    placed = split.ordered_holdout_split(lines, bucket_rows=bucket_rows, chunk=4).orderBy("position").collect()
    assert [(r["position"], r["row_number"], r["is_holdout"]) for r in placed] == [
        (i + 1, r[2], i >= cut) for i, r in enumerate(rows)]


def test_backtest_of_constant_prices_equals_a_refit_per_month(spark):
    # Country B has no lines in the second month, C appears in the last one.
    rows = [("2010-01", 0.1, "A", 3), ("2010-01", 0.1, "A", 5), ("2010-01", 0.1, "B", 9), ("2010-02", 0.1, "A", 4),
            ("2010-02", 0.1, "A", 8), ("2010-03", 0.1, "B", 1), ("2010-03", 0.1, "C", 7), ("2010-03", 0.1, "A", 2)]
    lines = spark.createDataFrame(rows, "year_month string, price double, country string, quantity bigint")
    got = {r["year_month"]: r for r in model.monthly_backtest(lines).collect()}
    assert sorted(got) == ["2010-02", "2010-03"]
    for month, result in got.items():
        train = lines.where(F.col("year_month") < month)
        test = model.moments(lines.where(F.col("year_month") == month), ["country"])
        expected = model.validate(model.moments(train, ["country"]), test, model.fit(train)).collect()[0]
        assert result["train_rows"] == train.count() and result["test_rows"] == expected["test_rows"]
        assert result["model_r2"] == pytest.approx(expected["model_r2"])
        assert result["baseline_r2"] == pytest.approx(expected["baseline_r2"])
