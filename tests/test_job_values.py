"""What the jobs return that no SQL statement describes, compared with simpler ways to get the same values."""

from __future__ import annotations

import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import checks, model, prepare
from ledgerlens.plans import ingest, quality, versions


@pytest.fixture(scope="module")
def landed(data_root):
    """A folder of its own with the small tables, so that its store of versions starts empty."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("invoice_lines", "version_log", "workbook_archives"):
        shutil.copy(f"{data_root}/sf0.01/{name}.parquet", folder)
    return folder


@pytest.mark.parametrize("job,key", [(quality.quality_report_per_file, "source_file"),
                                     (quality.quality_report_per_sheet, "source_sheet")])
def test_report_per_part_equals_a_report_on_that_part(spark, landed, job, key):
    lines = spark.read.parquet(f"{landed}/invoice_lines.parquet")
    got = job(spark, landed).collect()
    parts = sorted({r[key] for r in got})
    assert parts == sorted(r[0] for r in lines.select(key).distinct().collect())
    for part in parts[:2]:
        alone = {r["check_name"]: r for r in checks.report(lines.where(F.col(key) == part)).collect()}
        mine = {r["check_name"]: r for r in got if r[key] == part}
        assert mine.keys() == alone.keys() and len(mine) == 17
        for name, row in mine.items():
            assert row["passed"] == alone[name]["passed"], name
            assert row["observed"] == pytest.approx(alone[name]["observed"]), name


@pytest.mark.parametrize("near,exact,key", [
    (quality.approx_price_median_range, quality.price_median_range, None),
    (quality.approx_monthly_median_drift, quality.monthly_median_drift, "year_month")])
def test_approximate_medians_are_near_the_exact_ones(spark, landed, near, exact, key):
    got, expected = ({r[key] if key else 0: r.asDict() for r in job(spark, landed).collect()} for job in (near, exact))
    assert got.keys() == expected.keys() and got
    for name, row in got.items():
        for column in row.keys() & expected[name].keys():
            if isinstance(row[column], float):
                assert row[column] == pytest.approx(expected[name][column], rel=0.05, abs=0.05), (name, column)


def test_saved_lines_come_back_unchanged(spark, landed):
    lines = prepare.normalize_lines(spark.read.parquet(f"{landed}/invoice_lines.parquet"))
    saved = versions.ingest_lines_to_snapshot(spark, landed)
    assert saved.columns == lines.columns
    assert saved.exceptAll(lines).isEmpty() and lines.exceptAll(saved).isEmpty()


def test_saved_archives_come_back_unchanged(spark, landed):
    rows = ingest.normalized_archive_rows(spark, landed)
    for _ in range(2):  # a second run finds the same content and writes no second copy
        saved = ingest.ingest_archives_to_snapshot(spark, landed).select(*rows.columns)
        assert saved.count() > 0 and saved.exceptAll(rows).isEmpty() and rows.exceptAll(saved).isEmpty()


def test_training_step_reports_its_fit(spark, landed):
    complete = prepare.complete_cases(spark.read.parquet(f"{landed}/invoice_lines.parquet"))
    score = model.training_r2(complete).collect()[0]
    step = versions.train_and_publish(spark, landed).collect()[0]
    assert step["guard_passed"] and step["training_rows"] == score["training_rows"] == complete.count()
    assert step["training_score"] == pytest.approx(score["r2"])
