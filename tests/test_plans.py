"""Physical-plan properties: the hot jobs stay in the JVM, prune columns at the scan and never rank the lines in a
single unpartitioned window."""

from __future__ import annotations

import re

import pytest

from ledgerlens.operators import model, split
from ledgerlens.plans import lines, modelling, quality

JOBS = [quality.quality_report, quality.monthly_quality_profile, quality.monthly_share_drift,
        modelling.linear_regression_fit, modelling.training_r2, modelling.score_by_version,
        lines.ordered_holdout_split, lines.complete_cases]


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", 100_000)  # or the lists of filters are cut short
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_scan_reads_only_used_columns(spark, data_root):
    plan = _plan(quality.quality_report(spark, f"{data_root}/sf0.001"))
    read = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert read
    for schema in read:
        names = {field.split(":")[0] for field in schema.split(",")}
        assert not names & {"stock_code", "customer_id", "received_at", "source_file", "row_number"}


def test_segment_filter_reaches_the_scan(spark, data_root):
    plan = _plan(lines.segment_cancelled(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(invoice), StringStartsWith(invoice,C)]" in plan


def test_month_filter_reaches_the_scan(spark, data_root):
    pushed = re.search(r"PushedFilters: \[(.*?)\], ReadSchema", _plan(lines.reference_period(spark, f"{data_root}/sf0.001")))
    assert "GreaterThanOrEqual(invoice_date,2010-01-01T00:00)" in pushed[1]
    assert "LessThan(invoice_date,2010-02-01T00:00)" in pushed[1]


def test_ordered_split_ranks_within_buckets(spark, data_root):
    plan = _plan(lines.ordered_holdout_split(spark, f"{data_root}/sf0.001"))
    ranked = [line for line in plan.splitlines() if "Window [" in line and "copies" in line]
    assert ranked and all(re.search(r"\], \[source_file#\d+, source_sheet#\d+, _bucket#", line) for line in ranked)


def test_holdout_moments_shuffle_no_lines(spark, data_root):
    complete = modelling.complete_lines(spark, f"{data_root}/sf0.001")
    last = split.last_head_line(complete)
    parted = complete.withColumn("part", split.split_part(complete, last))
    plan = _plan(model.split_moments(parted, last["head_copies"])).splitlines()
    scan = next(i for i, line in enumerate(plan) if "FileScan" in line or "Scan parquet" in line)
    exchange = max(i for i, line in enumerate(plan[:scan]) if "Exchange" in line)
    # What leaves the tasks that read lines is aggregated already.
    assert any("HashAggregate" in line and "partial_count" in line for line in plan[exchange:scan])
