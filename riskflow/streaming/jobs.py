"""Structured Streaming jobs over the live log, held-out scores and stay records.

Every job reads a file source, writes through ``foreachBatch`` into folders keyed by batch
id (a replayed batch overwrites its own folder, so nothing is added twice) and keeps its
offsets in a checkpoint folder, so a stopped job resumes without losing or repeating rows.
Windowed aggregates use a watermark to bound state; rows more than the allowed lateness
behind the largest event time seen are dropped.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskflow import presets
from riskflow.functions.columns import risk_level, safe_ratio
from riskflow.functions.stages import shared_folder
from riskflow.operators import monitor as M
from riskflow.sources import prediction_log as L
from riskflow.sources.tables import table_path

LATENESS = "6 hours"
#: Epoch seconds of the year 9000, later than any prediction.
END_OF_LOG = 221845392000.0


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table folder (``<root>/<name>.parquet`` file or folder of part files) as a stream."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one job run under the session's shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                output_mode: str = "append", available_now: bool = True):
    """Start ``handler`` per micro-batch; with ``available_now`` process what is there and stop."""
    w = stream.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="15 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def latest_per_key(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """Rows of the newest batch that updated each key (update-mode results)."""
    df = spark.read.parquet(path)
    w = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    return df.withColumn("__r", F.row_number().over(w)).where("__r = 1").drop("__r", "batch_id")


# ---------------------------------------------------------------- log ingestion

def ingest_log_stream(stream: DataFrame, n_features: int, out: str, checkpoint: str,
                      available_now: bool = True):
    """Validate log lines as they arrive: accepted rows to ``out/predictions``, rejected
    lines with a reason to ``out/quarantine``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = L.parse_log(batch, n_features).persist()
        _write_batch(L.accepted(parsed), f"{out}/predictions", batch_id)
        _write_batch(L.rejected(parsed), f"{out}/quarantine", batch_id)
        parsed.unpersist()
    return run_batches(stream, handle, checkpoint, available_now=available_now)


def stream_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Run log ingestion over the log table as a stream; return the accepted rows."""
    run = run_folder(spark, "log-ingest")
    n = spark.read.parquet(table_path(root, "model_coefficients")).count()
    ingest_log_stream(table_stream(spark, root, "prediction_log"), n, run, f"{run}/_checkpoint")
    return spark.read.parquet(f"{run}/predictions").select(*L.PARSED_COLUMNS)


def _event_instant(df: DataFrame) -> DataFrame:
    """An instant (TIMESTAMP) for watermarking, independent of the session time zone."""
    return df.withColumn("__et", F.timestamp_seconds(F.col("ts")))


def _ntz(col: Column) -> Column:
    return L.epoch_to_ntz(F.unix_micros(col) / F.lit(1e6))


def accepted_stream(stream: DataFrame, n_features: int) -> DataFrame:
    return L.accepted(L.parse_log(stream, n_features))


def prediction_rate(accepted: DataFrame, window: str = "1 minute", lateness: str = LATENESS) -> DataFrame:
    """Counts per tumbling event-time window, tier and model version ('none' when absent)."""
    df = _event_instant(accepted).withWatermark("__et", lateness)
    agg = df.groupBy(F.window("__et", window).alias("w"), "risk_level",
                     F.coalesce("model_version", F.lit("none")).alias("model_version")) \
        .agg(F.count(F.lit(1)).alias("count"))
    return agg.select(_ntz(F.col("w.start")).alias("window_start"), _ntz(F.col("w.end")).alias("window_end"),
                      "risk_level", "model_version", "count")


def score_quantiles(accepted: DataFrame, window: str = "5 minutes", slide: str = "15 seconds",
                    lateness: str = LATENESS, bounds=M.SCORE_BOUNDS) -> DataFrame:
    """Sliding-window n, p50 and p95 of risk scores from cumulative bucket counts."""
    df = _event_instant(accepted).withWatermark("__et", lateness)
    agg = df.groupBy(F.window("__et", window, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col("risk_score") <= F.lit(float(b))).alias(f"c{i}") for i, b in enumerate(bounds)])
    cum = [F.col(f"c{i}") for i in range(len(bounds))]
    return agg.select(_ntz(F.col("w.start")).alias("window_start"), _ntz(F.col("w.end")).alias("window_end"),
                      "n", M.bucket_quantile(bounds, cum, F.col("n"), 0.5).alias("p50"),
                      M.bucket_quantile(bounds, cum, F.col("n"), 0.95).alias("p95"))


def final_windows(accepted: DataFrame, build: Callable[[DataFrame], DataFrame], run: str) -> DataFrame:
    """Every window of a log that has ended, each written once, when it can no longer change.

    A window is final when a row later than its end and the allowed lateness arrives. After the
    log's last row, an end mark far in the future takes that part; its own window is never final.
    """
    spark, marks = accepted.sparkSession, f"{run}/end-mark"
    spark.createDataFrame([], accepted.schema).write.parquet(marks)
    windows = build(accepted.unionByName(spark.readStream.schema(accepted.schema).parquet(marks)))
    emit_final_windows(windows, f"{run}/windows", f"{run}/_checkpoint")
    mark = {"ts": F.lit(END_OF_LOG)}
    spark.range(1).select(*[mark.get(c.name, F.lit(None)).cast(c.dataType).alias(c.name) for c in accepted.schema]) \
        .write.mode("append").parquet(marks)
    emit_final_windows(windows, f"{run}/windows", f"{run}/_checkpoint")
    return spark.read.parquet(f"{run}/windows").drop("batch_id")


def _log_windows(spark: SparkSession, root: str, name: str, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    n = spark.read.parquet(table_path(root, "model_coefficients")).count()
    return final_windows(accepted_stream(table_stream(spark, root, "prediction_log"), n), build, run_folder(spark, name))


def stream_prediction_rate(spark: SparkSession, root: str) -> DataFrame:
    """Predictions per minute, tier and model version over the log as a stream."""
    return _log_windows(spark, root, "prediction-rate", prediction_rate)


def stream_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 95th percentile of the scores of sliding windows over the log as a stream."""
    return _log_windows(spark, root, "score-quantiles", score_quantiles)


# ---------------------------------------------------------------- running metrics

def running_metrics(scores: DataFrame, threshold: float = presets.SERVING_THRESHOLD) -> DataFrame:
    """Running per-version counters over labelled scores; repeated rows count once."""
    s = scores.dropDuplicates(["model_name", "model_version", "stay_id"]) \
        .withColumn("pred_proba", F.when(~F.isnan("pred_proba"), F.col("pred_proba")))
    p, y = F.col("pred_proba"), F.col("label") == 1
    ok = p.isNotNull()
    pos = ok & (p >= threshold)
    lvl = risk_level(p, presets.HIGH_CUT, presets.MEDIUM_CUT)
    return s.groupBy("model_name", "model_version").agg(
        F.count_if(ok).alias("n"), F.count_if(~ok).alias("n_null"), F.avg(p).alias("mean_score"),
        *[F.count_if(lvl == t).alias(t.lower()) for t in ["HIGH", "MEDIUM", "LOW"]],
        F.count_if(pos & y).alias("tp"), F.count_if(pos & ~y).alias("fp"),
        F.count_if(ok & ~pos & ~y).alias("tn"), F.count_if(ok & ~pos & y).alias("fn"))


def with_rates(df: DataFrame) -> DataFrame:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return df.withColumns({"precision": safe_ratio(tp, tp + fp), "recall": safe_ratio(tp, tp + fn)})


def stream_running_metrics(spark: SparkSession, root: str) -> DataFrame:
    run = run_folder(spark, "running-metrics")
    result = running_metrics(table_stream(spark, root, "holdout_scores"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(with_rates(batch), f"{run}/updates", batch_id)
    run_batches(result, handle, f"{run}/_checkpoint", output_mode="update")
    return latest_per_key(spark, f"{run}/updates", ["model_name", "model_version"])


# ---------------------------------------------------------------- drift

def drift_stream(stream: DataFrame, n_features: int, names: DataFrame, out: str, checkpoint: str,
                 report: Callable[[DataFrame, DataFrame, int, DataFrame], DataFrame], windows: tuple[int, int],
                 available_now: bool = True):
    """After each batch, the drift report over all lines received so far; one report row per batch id.

    What the report needs of earlier lines is kept in ``out/state``: as many of the first and of the latest usable lines as
    ``windows`` says, and how many there were. A batch reads the state of the one before it and writes its own, so its work does
    not grow with the log and a replayed batch changes nothing. A line is expected to arrive once."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = L.vector_lines(batch, n_features).select("seq", "feature_vector").persist()
        state = new.select(F.lit("").alias("part"), "*", F.lit(0).cast("long").alias("n")).limit(0)
        if batch_id:
            state = spark.read.schema(state.schema).parquet(f"{out}/state/batch_id={batch_id - 1}")
        # The count stands in every row; there is none as long as no line was usable.
        n = new.count() + (state.agg(F.max("n")).first()[0] or 0)
        parts = [state.where(F.col("part") == part).select("seq", "feature_vector").unionByName(new).orderBy(order).limit(most)
                 .select(F.lit(part).alias("part"), "*", F.lit(n).cast("long").alias("n"))
                 for part, order, most in (("first", F.col("seq"), windows[0]), ("latest", F.col("seq").desc(), windows[1]))]
        _write_batch(parts[0].unionByName(parts[1]), f"{out}/state", batch_id)
        new.unpersist()
        kept = spark.read.schema(state.schema).parquet(f"{out}/state/batch_id={batch_id}")
        found = report(kept.where("part = 'first'"), kept.where("part = 'latest'"), n, names)
        _write_batch(found.withColumn("received_lines", F.lit(n).cast("long")), f"{out}/reports", batch_id)
    return run_batches(stream, handle, checkpoint, available_now=available_now)


def stream_drift(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """The drift report after the last batch of the log table, read as a stream."""
    from riskflow.plans.monitoring import LIVE_LINES, REFERENCE_LINES, drift_report_of
    run = run_folder(spark, "drift")
    coef = spark.read.parquet(table_path(root, "model_coefficients"))
    names = coef.select("position", "feature")
    drift_stream(table_stream(spark, root, "prediction_log", max_files), coef.count(), names, run, f"{run}/_checkpoint",
                 drift_report_of, (REFERENCE_LINES, LIVE_LINES))
    reports = spark.read.parquet(f"{run}/reports")
    last = reports.agg(F.max("batch_id")).collect()[0][0]
    return reports.where(F.col("batch_id") == last).drop("batch_id", "received_lines")


# ---------------------------------------------------------------- scoring

def score_stream(stream: DataFrame, score: Callable[[DataFrame], DataFrame],
                 lines: Callable[[DataFrame], DataFrame], out: str, checkpoint: str,
                 key: str = "stay_id", available_now: bool = True):
    """Score records as they arrive: scored rows to ``out/scored`` and one log line per
    scored record to ``out/log``, both keyed by batch id; a key is scored once."""
    deduped = stream.dropDuplicates([key])

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = score(batch).persist()
        _write_batch(scored, f"{out}/scored", batch_id)
        _write_batch(lines(scored), f"{out}/log", batch_id)
        scored.unpersist()
    return run_batches(deduped, handle, checkpoint, available_now=available_now)


def stream_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score the stays of the feature matrix as a stream and log one line per scored stay."""
    from riskflow.operators.linear import train_average_z
    from riskflow.plans import scoring
    from riskflow.plans.splits import matrix_with_split
    run = run_folder(spark, "stream-scoring")
    matrix_with_split(spark, root).write.parquet(f"{run}/input")
    stays = spark.read.parquet(f"{run}/input")
    model = scoring.linear_model(spark, root)
    offsets = train_average_z(stays.where(F.col("split") == "train"), model)
    version, model_type = scoring.serving_model(spark, root)
    score_stream(spark.readStream.schema(stays.schema).parquet(f"{run}/input"),
                 lambda batch: scoring.score_records(batch, model, offsets, version, model_type),
                 lambda scored: scoring.log_lines(scored, time.time()), f"{run}/out", f"{run}/_checkpoint")
    return spark.read.parquet(f"{run}/out/scored").select(*scoring.SCORED_COLUMNS)


def emit_final_windows(windowed: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Append-mode sink for a watermarked windowed aggregate: each window is written once,
    when the watermark has passed its end and it can no longer change."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out, batch_id)
    return run_batches(windowed, handle, checkpoint, output_mode="append", available_now=available_now)
