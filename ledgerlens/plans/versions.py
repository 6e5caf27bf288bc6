"""Catalog, snapshot and model-publishing jobs.

Jobs that save anything share one lasting store per table folder, below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``): its catalog starts as a copy of the table folder's save log, and snapshots and coefficient
tables are written beside it, where later jobs and sessions find them. Catalog rows are appended only after the data they point to
is complete, so a job that dies half way leaves no version that cannot be read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import is_missing_number, is_regular, month_key
from ledgerlens.operators import checks, differences, model, prepare, returns, split, versions
from ledgerlens.plans.modelling import head_and_holdout
from ledgerlens.session import path_exists, run_folder, store_folder
from ledgerlens.sources.tables import invoice_lines, scoring_requests, version_log

# Software a published model needs to be scored, recorded with it.
MODEL_DEPENDENCIES = ["pyspark>=4.1", "pyarrow"]
MODEL_TYPE = "least squares on price and one-hot country"
MODEL_INPUT = [("price", "float"), ("country", "string")]
MODEL_OUTPUT = [("quantity", "float")]

SAVE_COLUMNS = ["seq", "kind", "version_id", "path", "rows", "columns", "created_at", "source_url"]
PUBLISH_COLUMNS = ["seq", "kind", "version_id", "path", "created_at", "training_rows", "input_schema",
                   "output_schema", "training_score", "dependencies", "model_type"]


# ---------------------------------------------------------------------------------------------------------------
# Catalog reads


def snapshot_read_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The latest dataset version: id, portable path, rows and columns. Fails when there is none."""
    log = version_log(spark, folder)
    versions.resolve_latest(log, "dataset")
    return versions.latest(log, "dataset").select(
        "version_id", versions.portable_path(F.col("path")).alias("path"), "rows", "columns")


def read_latest_snapshot(spark: SparkSession, log: DataFrame, base: str) -> DataFrame:
    """Scan the latest dataset snapshot of a catalog; relative paths are taken below ``base``. Fails when it is not there."""
    entry = versions.resolve_latest(log, "dataset")
    path = entry["path"].replace("\\", "/")
    if "://" not in path and not path.startswith("/"):
        path = f"{base.rstrip('/')}/{path}"
    if not path_exists(spark, path):
        raise versions.VersionNotFound(f"dataset {entry['version_id']} is not at {path}")
    return spark.read.parquet(path)


def catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the save log into the stored catalog: one entry per (kind, version) with the metadata of its last save and
    the latest flag."""
    return merge_catalog(spark, version_log(spark, folder), f"{store_folder(spark, folder)}/versions")


def catalog_upsert_incremental(spark: SparkSession, folder: str, first_until: int = 20,
                               then_from: int = 16) -> DataFrame:
    """Merge the save log in two overlapping slices, as when a log is delivered again from a little earlier.

    The first slice ends with save ``first_until``, the second starts with ``then_from``. Saves in both count once.
    """
    log = version_log(spark, folder)
    table = f"{run_folder(spark, 'catalog')}/versions"
    merge_catalog(spark, log.where(F.col("event_seq") <= first_until), table)
    return merge_catalog(spark, log.where(F.col("event_seq") >= then_from), table)


def merge_catalog(spark: SparkSession, log: DataFrame, table: str) -> DataFrame:
    """Merge a save log into the saves stored at ``table``, store the result as a new generation and return the catalog.

    Generations are written as ``<table>/gen=<n>``; readers take the highest complete one. Saves that arrive late or again
    count once each. A log that changes nothing writes nothing.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    generations = []
    if fs.exists(root):
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("gen=") and path_exists(spark, f"{table}/{name}/_SUCCESS"):
                generations.append(int(name[4:]))
    saves = spark.read.parquet(f"{table}/gen={max(generations)}") if generations else None
    if saves is not None and versions.merge(None, log).exceptAll(saves.select(*versions.merge(None, log).columns)).isEmpty():
        return versions.fold(saves)
    target = f"{table}/gen={(max(generations) + 1) if generations else 1}"
    versions.merge(saves, log).coalesce(1).write.parquet(target)
    return versions.fold(spark.read.parquet(target))


def dataset_history(spark: SparkSession, folder: str) -> DataFrame:
    return versions.dataset_history(version_log(spark, folder))


def model_history(spark: SparkSession, folder: str) -> DataFrame:
    return versions.model_history(version_log(spark, folder))


# ---------------------------------------------------------------------------------------------------------------
# Dataset snapshots


def table_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Content id and row count of the normalised lines."""
    return versions.fingerprint(prepare.normalize_lines(invoice_lines(spark, folder)))


def open_store(spark: SparkSession, folder: str) -> str:
    """The store of saved versions for the tables in ``folder``; the first use copies their save log into its catalog."""
    root = store_folder(spark, folder)
    versions.seed_catalog(spark, root, version_log(spark, folder))
    return root


def save_snapshot(spark: SparkSession, rows: DataFrame, root: str, source_url: str | None = None) -> DataFrame:
    """Save normalised rows as a content-addressed snapshot below ``root`` and append the catalog row.

    The rows are fingerprinted first; the snapshot is written (partitioned by month, for pruning) only when no
    complete copy with that id exists, and the catalog row is appended afterwards, making it the latest dataset.
    """
    fp = versions.fingerprint(rows).collect()[0]
    path, _ = versions.write_once(spark, rows, f"{root}/datasets", fp["version_id"], partition_by=["year_month"])
    appended = versions.append_save(spark, root, {
        "kind": "dataset", "version_id": fp["version_id"], "path": path, "rows": fp["rows"],
        "columns": list(prepare.SNAPSHOT_COLUMNS), "source_url": source_url})
    return appended.select(F.col("event_seq").alias("seq"), *SAVE_COLUMNS[1:])


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Snapshot rows in their saved column order."""
    return spark.read.parquet(path).select(*prepare.SNAPSHOT_WITH_POSITION)


def snapshot_write(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise the landed lines, save them under their content id and return the appended catalog row."""
    root = open_store(spark, folder)
    return save_snapshot(spark, prepare.normalize_lines(invoice_lines(spark, folder)), root, source_url=folder)


def ingest_lines_to_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Save the normalised lines as the latest dataset version and return its rows, as any later reader of the catalog gets them."""
    root = open_store(spark, folder)
    save_snapshot(spark, prepare.normalize_lines(invoice_lines(spark, folder)), root, source_url=folder)
    return read_latest_snapshot(spark, versions.read_catalog(spark, root), root).select(*prepare.SNAPSHOT_WITH_POSITION)


def dataset_version_diff(spark: SparkSession, folder: str, old_until: str = "2011-12-01 00:00:00+00:00") -> DataFrame:
    """What changed from the lines landed before ``old_until`` to the whole log without repeated sales.

    Both versions are saved under their content ids and compared as stored: one row per distinct line that they do not hold
    equally often, with its two counts.
    """
    root = open_store(spark, folder)
    lines = invoice_lines(spark, folder)
    stored = []
    # Each version is read for its id and for the save.
    for version in (lines.where(F.col("received_at") < F.lit(old_until).cast("timestamp")),
                    prepare.deduplicated(lines.drop("received_at"), read_again=True)):
        rows = prepare.normalize_lines(version).select(*prepare.SNAPSHOT_COLUMNS)
        path, _ = versions.write_once(spark, rows, f"{root}/datasets", versions.fingerprint(rows).collect()[0]["version_id"],
                                      partition_by=["year_month"])
        stored.append(spark.read.schema(rows.schema).parquet(path).select(*prepare.SNAPSHOT_COLUMNS))
    return differences.row_differences(*stored, prepare.SNAPSHOT_COLUMNS)


# ---------------------------------------------------------------------------------------------------------------
# Models


def coefficient_table(coefficients: DataFrame, model_id: str) -> DataFrame:
    """A fitted model in the stored layout (model_id, country, effect, slope, intercept)."""
    return coefficients.select(F.lit(model_id).alias("model_id"), "country", "effect", "slope", "intercept")


def model_content_id(coefficients: DataFrame) -> str:
    """Content id of a coefficient table, with coefficients rounded to 9 significant digits first, so that sums
    merged in a different order give the same id."""
    rounded = [F.format_string("%.8e", F.col(c)) for c in ("effect", "slope", "intercept")]
    return versions.fingerprint(coefficients.select("country", "effect", "slope", "intercept"),
                                columns=[F.col("country"), *rounded]).collect()[0]["version_id"]


def publish_model(spark: SparkSession, coefficients: DataFrame, training_rows: int, training_score: float,
                  root: str) -> DataFrame:
    """Store a coefficient table under its content id (unless present) and append it as the latest model."""
    coefficients = coefficients.select("country", "effect", "slope", "intercept")
    version_id = model_content_id(coefficients)
    path, _ = versions.write_once(spark, coefficient_table(coefficients, version_id).coalesce(1),
                                  f"{root}/models", version_id)
    appended = versions.append_save(spark, root, {
        "kind": "model", "version_id": version_id, "path": path, "training_rows": int(training_rows),
        "input_schema": [{"name": n, "type": t} for n, t in MODEL_INPUT],
        "output_schema": [{"name": n, "type": t} for n, t in MODEL_OUTPUT],
        "training_score": float(training_score) if training_score is not None else None,
        "dependencies": list(MODEL_DEPENDENCIES), "model_type": MODEL_TYPE})
    return appended.select(F.col("event_seq").alias("seq"), *PUBLISH_COLUMNS[1:])


def read_model(spark: SparkSession, root: str, version_id: str | None = None) -> DataFrame:
    """The stored coefficients of a published model, by default the latest one."""
    entry = versions.resolve_version(versions.read_catalog(spark, root), "model", version_id)
    return spark.read.parquet(entry["path"])


def fit_and_score(complete: DataFrame) -> tuple[DataFrame, dict]:
    """Fit on the lines; returns the coefficient table (materialised in the shared folder, since it is read by
    several actions) and the training row count and in-sample R-squared, all from one moment pass."""
    return fit_and_score_moments(model.moments(complete, ["country"]).checkpoint())


def fit_and_score_moments(m: DataFrame) -> tuple[DataFrame, dict]:
    """:func:`fit_and_score` on lines given by their moments per country."""
    coefficients = model.fit_from_moments(m).checkpoint()
    s = model.score_moments(m, coefficients).select(
        F.col("test_rows").cast("bigint").alias("training_rows"),
        model.training_r2_value(F.col("ss_res"), F.col("ss_tot")).alias("r2")).collect()[0]
    return coefficients, {"training_rows": s["training_rows"] or 0, "r2": s["r2"]}


def model_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the demand model on the complete regular lines and publish it as the latest model version."""
    root = open_store(spark, folder)
    coefficients, stats = fit_and_score(prepare.complete_cases(invoice_lines(spark, folder)))
    return publish_model(spark, coefficients, stats["training_rows"], stats["r2"], root)


def train(spark: SparkSession, lines: DataFrame, root: str, min_rows: int = 1000) -> dict:
    """Guard the size, fit and publish. Returns the training row count, the guard verdict and, when it passed,
    the published version id, score and coefficients."""
    complete = prepare.complete_cases(lines)
    rows = split.min_rows_guard(complete, min_rows).collect()[0]
    out = {"training_rows": int(rows["rows"]), "guard_passed": bool(rows["passed"]), "version_id": None,
           "training_score": None, "coefficients": None}
    if not out["guard_passed"]:
        return out
    coefficients, stats = fit_and_score(complete)
    saved = publish_model(spark, coefficients, stats["training_rows"], stats["r2"], root).collect()[0]
    out.update(version_id=saved["version_id"], training_score=saved["training_score"], coefficients=coefficients)
    return out


def train_and_publish(spark: SparkSession, folder: str) -> DataFrame:
    """The training step: size guard, then fit and publish; one row with the verdict and the new version."""
    root = open_store(spark, folder)
    out = train(spark, invoice_lines(spark, folder), root)
    return spark.createDataFrame(
        [(out["training_rows"], out["guard_passed"], out["version_id"], out["training_score"])],
        "training_rows bigint, guard_passed boolean, version_id string, training_score double")


def train_and_score_requests(spark: SparkSession, folder: str, min_rows: int = 1000) -> DataFrame:
    """Train on all landed lines, publish, and score every request with the model as it was stored.

    Fails, and publishes nothing, when there are fewer than ``min_rows`` training lines.
    """
    root = open_store(spark, folder)
    out = train(spark, invoice_lines(spark, folder), root, min_rows)
    if not out["guard_passed"]:
        raise ValueError(f"{out['training_rows']} training lines, at least {min_rows} are needed")
    scored = model.predict(scoring_requests(spark, folder), read_model(spark, root, out["version_id"]))
    return scored.select("request_id", F.lit(out["version_id"]).alias("model_id"), "prediction")


def net_demand_training(spark: SparkSession, folder: str, min_rows: int = 1000) -> DataFrame:
    """Train, publish and validate on sales net of returns, so that orders sent back do not count as demand.

    Each sale is lowered by the units that were returned, and sales that came back whole are dropped. Fails, and publishes
    nothing, when fewer than ``min_rows`` training lines remain.
    """
    root = open_store(spark, folder)
    once, net = run_folder(spark, "single-lines"), run_folder(spark, "net-lines")
    prepare.deduplicated(invoice_lines(spark, folder)).drop("description", "received_at").write.parquet(once)
    lines = spark.read.parquet(once)
    sales = prepare.regular(lines).select(*prepare.POSITION, "invoice", "price", "country", "quantity")
    # The matches are read for the marks and for the units.
    matched = run_folder(spark, "matched-returns")
    returns.match_returns(lines).write.parquet(matched)
    returns.net_of_returns(sales, spark.read.parquet(matched)).write.parquet(net)
    sold = spark.read.parquet(net)
    sent_back = (F.col("returned_units") > 0) & (F.col("quantity") == 0)
    counts = sold.agg(F.coalesce(F.sum("returned_units"), F.lit(0)), F.count_if(sent_back)).first()
    left = sold.where(~sent_back)
    out = train(spark, left, root, min_rows)
    if not out["guard_passed"]:
        raise ValueError(f"{out['training_rows']} training lines, at least {min_rows} are needed")
    head, holdout = head_and_holdout(prepare.complete_cases(left))
    verdict = model.validate(head, holdout, read_model(spark, root, out["version_id"])).first()
    return spark.createDataFrame([(*counts, out["training_rows"], out["version_id"], *verdict)], (
        "cancelled_units bigint, dropped_lines bigint, training_rows bigint, model_id string, test_rows bigint, "
        "model_r2 double, baseline_r2 double, passed boolean"))


def retrain_when_stale(spark: SparkSession, folder: str, min_rows: int = 1000) -> DataFrame:
    """Replay the months with one served model that is trained again only after a month in which the mean predicts better.

    The first model is trained once the earlier months hold ``min_rows`` lines. Every model is published before it serves,
    and each month is scored with the stored one. A model is scored on all later months at once, so there are as many
    rounds of jobs as models.
    """
    root = open_store(spark, folder)
    lines = invoice_lines(spark, folder).withColumn("year_month", month_key("invoice_date"))
    complete = prepare.complete_cases(lines, keep=["year_month"]).where("year_month is not null")
    m = model.moments(complete, ["year_month", "country"]).checkpoint()
    # One row per month.
    months = m.groupBy("year_month").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("my")).alias("units")).orderBy("year_month").collect()
    earlier, before = [], (0, 0.0)
    for month in months:
        earlier.append(before)
        before = (before[0] + month["n"], before[1] + month["units"])
    means = spark.createDataFrame([(month["year_month"], units / rows) for month, (rows, units) in zip(months, earlier) if rows],
                                  "year_month string, baseline_mean double")
    replay, at = [], next((at for at, (rows, _) in enumerate(earlier) if rows >= max(1, min_rows)), len(months))
    while at < len(months):
        until = months[at - 1]["year_month"]
        coefficients, fit = fit_and_score_moments(model.merge_moments(m.where(F.col("year_month") <= until), ["country"]).checkpoint())
        saved = publish_model(spark, coefficients, fit["training_rows"], fit["r2"], root).first()
        later = means.where(F.col("year_month") > until)
        served = read_model(spark, root, saved["version_id"]).crossJoin(F.broadcast(later.select("year_month")))
        scores = model.score_moments(m.where(F.col("year_month") > until), served, by=["year_month"], baseline=later)
        rows = scores.select("year_month", "test_rows", model.r2(F.col("ss_res"), F.col("ss_tot")).alias("model_r2"),
                             model.r2(F.col("ss_base"), F.col("ss_tot")).alias("baseline_r2")).orderBy("year_month").collect()
        for row in rows:
            at += 1
            stale = row["model_r2"] < row["baseline_r2"]
            replay.append((row["year_month"], until, fit["training_rows"], row["test_rows"], row["model_r2"], row["baseline_r2"], stale))
            if stale:
                break
    return spark.createDataFrame(replay, (
        "year_month string, trained_until string, train_rows bigint, test_rows bigint, model_r2 double, baseline_r2 double, "
        "retrained boolean"))


def clean_and_retrain(spark: SparkSession, folder: str, min_rows: int = 1000,
                      thresholds: checks.Thresholds = checks.RETAIL) -> DataFrame:
    """Quarantine unusable lines, save the rest as the latest dataset, then check, train and validate on that dataset.

    Regular lines without a quantity, price or date are unusable. They go to a table of their own beside the snapshots.
    One row tells how far the job came; what did not run is null.
    """
    root = open_store(spark, folder)
    lines = invoice_lines(spark, folder)
    unusable = is_regular("invoice") & (F.col("quantity").isNull() | is_missing_number("price")
                                        | F.col("invoice_date").isNull())
    quarantined = lines.where(unusable)
    aside, _ = versions.write_once(spark, quarantined, f"{root}/quarantine",
                                   versions.fingerprint(quarantined).collect()[0]["version_id"])
    saved = save_snapshot(spark, prepare.normalize_lines(lines.where(~unusable)), root, source_url=folder).collect()[0]
    result = {"dataset_id": saved["version_id"], "quarantined_lines": spark.read.parquet(aside).count(),
              "saved_lines": saved["rows"]}
    dataset = prepare.snapshot_as_lines(read_snapshot(spark, saved["path"]))
    result["failed_checks"] = checks.report(dataset, t=thresholds).where(~F.col("passed")).count()
    if result["failed_checks"] == 0:
        out = train(spark, dataset, root, min_rows)
        result |= {"training_rows": out["training_rows"], "model_id": out["version_id"],
                   "training_score": out["training_score"]}
        if out["guard_passed"]:
            head, holdout = head_and_holdout(prepare.complete_cases(dataset))
            result |= model.validate(head, holdout, read_model(spark, root, out["version_id"])).collect()[0].asDict()
    return spark.createDataFrame([result], (
        "dataset_id string, quarantined_lines bigint, saved_lines bigint, failed_checks bigint, training_rows bigint, "
        "model_id string, training_score double, test_rows bigint, model_r2 double, baseline_r2 double, passed boolean"))


def gated_training(spark: SparkSession, folder: str, min_rows: int = 1000,
                   thresholds: checks.Thresholds = checks.RETAIL) -> DataFrame:
    """Check the data, then train and publish, then validate; stop at the first failed stage.

    See :func:`run_gated_training` for the stages.
    """
    root = open_store(spark, folder)
    return run_gated_training(spark, invoice_lines(spark, folder), root, min_rows, thresholds)


def run_gated_training(spark: SparkSession, lines: DataFrame, root: str, min_rows: int = 1000,
                       thresholds: checks.Thresholds = checks.RETAIL) -> DataFrame:
    """The gated training job over resolved ``lines``, publishing into the catalog under ``root``.

    Every stage reads the same lines. The model is published before validation and stays latest even if
    validation fails; verdicts are rows and failed stages never raise.
    """
    verdict = checks.gate(checks.report(lines, t=thresholds)).first()
    stages = [("data_checks", True, verdict["passed"], float(len(verdict["failed_checks"])))]
    if verdict["passed"]:
        out = train(spark, lines, root, min_rows)
        stages.append(("train", True, out["guard_passed"], float(out["training_rows"])))
        if out["guard_passed"]:
            head, holdout = head_and_holdout(prepare.complete_cases(lines))
            v = model.validate(head, holdout, out["coefficients"]).collect()[0]
            gap = None if v["model_r2"] is None else v["model_r2"] - v["baseline_r2"]
            stages.append(("validate", True, gap is not None and gap >= 0, gap))
    names = ["data_checks", "train", "validate"]
    stages += [(name, False, None, None) for name in names[len(stages):]]
    return spark.createDataFrame(stages, "stage string, ran boolean, passed boolean, value double")


# ---------------------------------------------------------------------------------------------------------------
# DuckDB statements of what the catalog reads return (tables registered as views under their names).

SNAPSHOT_READ_LATEST_SQL = """
SELECT version_id, replace(path, '\\', '/') AS path, rows, columns FROM version_log
WHERE kind = 'dataset' ORDER BY event_seq DESC LIMIT 1"""

CATALOG_UPSERT_SQL = """
SELECT kind, version_id, event_seq, saves, created_at, path, rows, training_rows, training_score,
       event_seq = max(event_seq) OVER (PARTITION BY kind) AS is_latest
FROM (SELECT *, count(*) OVER (PARTITION BY kind, version_id)::BIGINT AS saves FROM version_log)
QUALIFY row_number() OVER (PARTITION BY kind, version_id ORDER BY event_seq DESC) = 1"""

CATALOG_UPSERT_INCREMENTAL_SQL = CATALOG_UPSERT_SQL

DATASET_HISTORY_SQL = """
SELECT version_id, path, rows, columns, created_at, source_url FROM version_log WHERE kind = 'dataset'
QUALIFY row_number() OVER (PARTITION BY version_id ORDER BY event_seq DESC) = 1"""

MODEL_HISTORY_SQL = """
SELECT version_id, path, created_at, training_rows, input_schema, output_schema, training_score, dependencies,
       model_type FROM version_log WHERE kind = 'model'
QUALIFY row_number() OVER (PARTITION BY version_id ORDER BY event_seq DESC) = 1"""
