"""Content ids, snapshot saves, the catalog fold and model publishing."""

from __future__ import annotations

import math
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import checks, model, prepare, returns, versions
from ledgerlens.plans import modelling, versions as jobs
from ledgerlens.session import store_folder


def _rows(spark):
    return spark.createDataFrame(
        [("a", 1.0, None), ("b", float("nan"), "x"), ("b", float("nan"), "x"), (None, 0.0, "")],
        "k string, v double, s string")


def test_fingerprint_ignores_order_and_partitioning(spark):
    df = _rows(spark)
    a = versions.fingerprint(df).collect()[0]
    b = versions.fingerprint(df.repartition(3).orderBy(F.desc("k"))).collect()[0]
    assert a == b and a["rows"] == 4 and len(a["version_id"]) == 12


@pytest.mark.parametrize("change", [
    lambda df: df.limit(3),
    lambda df: df.union(df.limit(1)),
    lambda df: df.withColumn("s", F.when(F.col("s") == "", None).otherwise(F.col("s"))),
    lambda df: df.withColumn("v", F.when(F.isnan("v"), None).otherwise(F.col("v"))),
    lambda df: df.withColumnRenamed("s", "t"),
])
def test_fingerprint_changes_with_content(spark, change):
    df = _rows(spark)
    assert versions.fingerprint(df).collect()[0] != versions.fingerprint(change(df)).collect()[0]


def test_fingerprint_tells_in_which_column_a_null_is(spark):
    one = spark.createDataFrame([("a", None), ("b", "c")], "k string, v string")
    other = spark.createDataFrame([(None, "a"), ("b", "c")], "k string, v string")
    assert versions.fingerprint(one).collect()[0] != versions.fingerprint(other).collect()[0]


def test_saves_after_an_interrupted_write_leave_one_complete_copy(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{root}/abc/_temporary")  # what an interrupted write leaves
    saves = [versions.write_once(spark, _rows(spark), root, "abc") for _ in range(3)]
    assert [written for _, written in saves] == [True, False, False]
    assert len({path for path, _ in saves}) == 1 and spark.read.parquet(saves[0][0]).count() == 4


@pytest.fixture(scope="module")
def landed(spark, data_root):
    """A folder of its own with the small tables, so that its store of versions starts empty."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("invoice_lines", "version_log", "scoring_requests"):
        shutil.copy(f"{data_root}/sf0.01/{name}.parquet", folder)
    return folder


def test_second_save_of_a_folder_writes_only_a_catalog_row(spark, landed):
    last = versions.resolve_latest(spark.read.parquet(f"{landed}/version_log.parquet").orderBy("event_seq"), "dataset")
    first, second = (jobs.snapshot_write(spark, landed).collect()[0] for _ in range(2))
    assert second["seq"] == first["seq"] + 1 > last["event_seq"] and second["path"] == first["path"]
    catalog = versions.read_catalog(spark, store_folder(spark, landed))
    read = jobs.read_latest_snapshot(spark, catalog, landed)
    assert read.count() == first["rows"] == spark.read.parquet(f"{landed}/invoice_lines.parquet").count()


def test_requests_are_scored_with_the_published_model(spark, landed):
    scored = jobs.train_and_score_requests(spark, landed)
    model_id = scored.first()["model_id"]
    catalog = versions.read_catalog(spark, store_folder(spark, landed))
    assert versions.resolve_latest(catalog, "model")["version_id"] == model_id
    fitted = model.fit(prepare.complete_cases(spark.read.parquet(f"{landed}/invoice_lines.parquet")))
    requests = spark.read.parquet(f"{landed}/scoring_requests.parquet")
    expected = {r["request_id"]: r["prediction"] for r in model.predict(requests, fitted).collect()}
    got = {r["request_id"]: r["prediction"] for r in scored.collect()}
    assert got == {k: v if v is None else pytest.approx(v) for k, v in expected.items()}
    with pytest.raises(ValueError):
        jobs.train_and_score_requests(spark, landed, min_rows=10 ** 9)


def test_clean_and_retrain_works_on_the_saved_lines(spark, landed):
    lines = spark.read.parquet(f"{landed}/invoice_lines.parquet")
    stopped = jobs.clean_and_retrain(spark, landed).collect()[0]
    assert stopped["failed_checks"] > 0 and stopped["training_rows"] is None and stopped["passed"] is None
    done = jobs.clean_and_retrain(spark, landed, thresholds=checks.Thresholds(share_tolerance=0.5)).collect()[0]
    bad = lines.where("(invoice is null or invoice not like 'C%') and (quantity is null or price is null or "
                      "isnan(price) or invoice_date is null)").count()
    assert done["quarantined_lines"] == bad and done["quarantined_lines"] + done["saved_lines"] == lines.count()
    assert done["failed_checks"] == 0 and done["model_id"] and done["test_rows"] > 0 and done["passed"] is not None


def test_save_twice_keeps_one_copy_and_moves_latest(spark, data_root):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = prepare.normalize_lines(spark.read.parquet(f"{data_root}/sf0.001/invoice_lines.parquet"))
    other = lines.limit(100)
    a1 = jobs.save_snapshot(spark, lines, root).collect()[0]
    b = jobs.save_snapshot(spark, other, root).collect()[0]
    a2 = jobs.save_snapshot(spark, lines, root).collect()[0]
    assert a1["version_id"] == a2["version_id"] != b["version_id"]
    assert a1["path"] == a2["path"]
    assert [a1["seq"], b["seq"], a2["seq"]] == [1, 2, 3]
    log = versions.read_catalog(spark, root)
    assert versions.resolve_latest(log, "dataset")["version_id"] == a1["version_id"]
    assert versions.dataset_history(log).count() == 2
    back = jobs.read_snapshot(spark, a2["path"])
    assert back.count() == lines.count()
    assert versions.fingerprint(back).collect()[0]["version_id"] == a1["version_id"]


def test_catalog_merge_is_idempotent(spark, data_root):
    log = spark.read.parquet(f"{data_root}/sf0.01/version_log.parquet")
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/catalog"
    first = jobs.merge_catalog(spark, log.where("event_seq <= 20"), table)
    second = jobs.merge_catalog(spark, log, table)
    third = jobs.merge_catalog(spark, log, table)
    direct = versions.fold(log)
    cols = versions.CATALOG_STATE
    assert sorted(second.select(*cols).collect()) == sorted(direct.select(*cols).collect())
    assert sorted(third.select(*cols).collect()) == sorted(direct.select(*cols).collect())
    assert first.where("is_latest").count() == 2
    assert direct.where("is_latest").groupBy("kind").count().where("count != 1").count() == 0


def test_late_and_replaced_saves_reach_the_catalog(spark, data_root):
    log = spark.read.parquet(f"{data_root}/sf0.001/version_log.parquet")
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/catalog"
    jobs.merge_catalog(spark, log.where("event_seq % 3 != 1"), table)
    late = jobs.merge_catalog(spark, log.where("event_seq % 3 = 1"), table)
    assert late.exceptAll(versions.fold(log)).isEmpty() and late.count() == versions.fold(log).count()
    moved = log.withColumn("path", F.concat("path", F.lit("-moved")))
    assert jobs.merge_catalog(spark, moved, table).exceptAll(versions.fold(moved)).isEmpty()


def test_missing_snapshot_is_named(spark, data_root):
    log = spark.read.parquet(f"{data_root}/sf0.001/version_log.parquet")
    with pytest.raises(versions.VersionNotFound, match="is not at"):
        jobs.read_latest_snapshot(spark, log, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_model_serves_until_it_falls_behind(spark, landed):
    replay = jobs.retrain_when_stale(spark, landed, min_rows=5000).orderBy("year_month").collect()
    fresh = {row.year_month: row for row in modelling.monthly_backtest(spark, landed).collect()}
    assert [row.year_month for row in replay] == [month for month in sorted(fresh) if fresh[month].train_rows >= 5000]
    last = None
    for row in replay:
        assert row.test_rows == fresh[row.year_month].test_rows
        assert row.baseline_r2 == pytest.approx(fresh[row.year_month].baseline_r2)
        assert row.retrained == (row.model_r2 < row.baseline_r2)
        if last is None or last.retrained:  # a model trained on all earlier months, as in the backtest
            assert row.trained_until == max(month for month in [*fresh, "2009-12"] if month < row.year_month)
            assert row.train_rows == fresh[row.year_month].train_rows
            assert row.model_r2 == pytest.approx(fresh[row.year_month].model_r2)
        else:
            assert (row.trained_until, row.train_rows) == (last.trained_until, last.train_rows)
        last = row


def test_net_demand_counts_no_returned_units(spark, landed):
    [row] = jobs.net_demand_training(spark, landed).collect()
    once = prepare.deduplicated(spark.read.parquet(f"{landed}/invoice_lines.parquet"))
    matched = returns.match_returns(once).where("sale_row is not null")
    assert row.cancelled_units == matched.agg(F.sum("units")).first()[0] > 0
    assert 0 < row.dropped_lines <= matched.count()
    assert prepare.complete_cases(once).count() - row.dropped_lines <= row.training_rows < prepare.complete_cases(once).count()
    with pytest.raises(ValueError, match="training lines"):
        jobs.net_demand_training(spark, landed, min_rows=10 ** 9)


def test_latest_fails_on_empty_catalog(spark):
    empty = spark.createDataFrame([], versions.CATALOG_SCHEMA)
    with pytest.raises(versions.VersionNotFound):
        versions.resolve_latest(empty, "dataset")
    assert versions.model_history(empty).count() == 0


def test_model_publish_is_content_addressed(spark, data_root):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    complete = prepare.complete_cases(spark.read.parquet(f"{data_root}/sf0.001/invoice_lines.parquet"))
    coefficients, stats = jobs.fit_and_score(complete)
    one = jobs.publish_model(spark, coefficients, stats["training_rows"], stats["r2"], root).collect()[0]
    again = jobs.publish_model(spark, model.fit(complete.repartition(5)), stats["training_rows"], stats["r2"],
                               root).collect()[0]
    assert one["version_id"] == again["version_id"] and one["path"] == again["path"]
    assert again["seq"] == one["seq"] + 1
    stored = spark.read.parquet(one["path"])
    assert stored.count() == coefficients.count()
    assert [tuple(x) for x in one["input_schema"]] == [("price", "float"), ("country", "string")]
    assert not math.isnan(one["training_score"])


def test_gated_training_stages(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.01/invoice_lines.parquet")
    log = spark.read.parquet(f"{data_root}/sf0.01/version_log.parquet")

    def run(**kw):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        versions.seed_catalog(spark, root, log)
        stages = {r["stage"]: r for r in jobs.run_gated_training(spark, lines, root, **kw).collect()}
        return stages, versions.read_catalog(spark, root)

    failed, catalog = run()
    assert not failed["data_checks"]["passed"] and not failed["train"]["ran"] and failed["validate"]["passed"] is None
    assert catalog.count() == log.count()

    relaxed = checks.Thresholds(share_tolerance=0.5)
    ok, catalog = run(thresholds=relaxed)
    assert ok["data_checks"]["passed"] and ok["train"]["passed"] and ok["validate"]["ran"]
    newest = versions.resolve_latest(catalog, "model")
    assert newest["event_seq"] == log.count() + 1 and newest["training_rows"] == ok["train"]["value"]

    small, catalog = run(thresholds=relaxed, min_rows=10 ** 9)
    assert not small["train"]["passed"] and not small["validate"]["ran"]
    assert catalog.count() == log.count()
