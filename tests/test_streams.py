"""Monitoring streams over several micro-batches and restarts against one count over everything."""

from __future__ import annotations

import datetime as dt

from ledgerlens.streaming import jobs


def land(spark, folder, months):
    """One file of made-up lines, one in each month given; every second one lacks a description."""
    rows = [("f", "s", number, "1", "A", None if number % 2 else "cup", 1, month and dt.datetime(2010, month, 1), 2.0, None, "EIRE",
             dt.datetime(2011, 1, 1)) for number, month in enumerate(months)]
    spark.createDataFrame(rows, jobs.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def run(spark, tmp_path):
    stream = jobs.landed(spark, f"{tmp_path}/in", jobs.LINE_SCHEMA, files_per_trigger=1)
    jobs.start_monthly_null_rate(stream, f"{tmp_path}/out", f"{tmp_path}/state", available_now=True).awaitTermination()
    return sorted(map(tuple, jobs.latest_result(spark, f"{tmp_path}/out").collect()), key=str)


def test_changes_add_up_to_the_whole_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "WHOLE_EVERY", 3)
    landed = [[1, 1, 2], [2, 2], [None, 3], [1], [3, None, None], [4], [4, 1]]
    for number, months in enumerate(landed, 1):
        land(spark, f"{tmp_path}/in", months)
        if number % 2:  # the stream stops and starts again, sometimes with two files to read
            expected = jobs.monthly_null_counts(spark.read.parquet(f"{tmp_path}/in")).collect()
            assert run(spark, tmp_path) == sorted(map(tuple, expected), key=str)


def test_only_changed_groups_are_written(spark, tmp_path):
    for months in ([1, 2, 3], [2]):
        land(spark, f"{tmp_path}/in", months)
        run(spark, tmp_path)
    written = [spark.read.parquet(path).count() for path in jobs.complete_copies(spark, f"{tmp_path}/out/changes-*")]
    assert written == [3, 1]


def test_replayed_batch_is_written_once(spark, tmp_path):
    groups = spark.createDataFrame([("2010-01", 1)], "year_month string, lines long")
    for _ in range(2):
        jobs._write_changes(groups, ("year_month",), 0, str(tmp_path))
    assert jobs.latest_result(spark, str(tmp_path)).collect() == groups.collect()
    assert len(jobs.complete_copies(spark, f"{tmp_path}/changes-*")) == 1


def test_deduplicating_keeps_no_rows_in_state(spark, tmp_path):
    for _ in range(2):
        land(spark, f"{tmp_path}/in", [1, 2, None, 2])
        stream = jobs.landed(spark, f"{tmp_path}/in", jobs.LINE_SCHEMA, files_per_trigger=1)
        query = jobs.start_deduplicated_lines(stream, f"{tmp_path}/out", f"{tmp_path}/state", available_now=True)
        query.awaitTermination()
        assert query.lastProgress["stateOperators"] == []
    # A batch that is run again after a failure adds nothing.
    jobs._append_new_lines(spark.read.parquet(f"{tmp_path}/in"), 1, f"{tmp_path}/out", "7 days")
    assert sorted(row.row_number for row in jobs.read_appended(spark, f"{tmp_path}/out").collect()) == [0, 1, 2, 3]


def test_lines_without_a_place_are_copies_of_each_other(spark, tmp_path):
    line = (None, "s", None, "1", "A", None, 1, None, 2.0, None, "EIRE", None)
    for batch in range(2):
        jobs._append_new_lines(spark.createDataFrame([line, line], jobs.LINE_SCHEMA), batch, str(tmp_path), "7 days")
    assert jobs.read_appended(spark, str(tmp_path)).count() == 1
