"""Scoring-request streams: dedup, scoring, running null profile, category drift.

Redelivered requests keep their id and differ only in a later received_at,
so a request is identified by request_id alone and kept once, whatever
the delivery order or how the stream is cut into batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tabreg.functions.derive import add_study_features
from tabreg.functions.predicates import all_present
from tabreg.streaming.runner import batch_writer, latest_per_key, read_batches, run_to_end, use_scalable_state

KEY = "request_id"


def deliveries(stream: DataFrame) -> DataFrame:
    """Streaming aggregate per request: its earliest delivery, first arrival and delivery count.

    State holds one row per distinct request (RocksDB-backed); results are
    emitted in update mode, so only requests touched by a batch leave it.
    The earliest delivery is taken by received_at, so the result does not
    depend on how the stream is cut into batches or on arrival order.
    """
    fields = [c for c in stream.columns if c != KEY]
    return stream.groupBy(KEY).agg(
        F.min_by(F.struct(*fields), F.col("received_at")).alias("d"),
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("n_deliveries"),
    )


def _flatten(rows: DataFrame) -> DataFrame:
    return rows.select(KEY, "d.*", "first_received_at", F.col("n_deliveries").cast("bigint"))


def run_deliveries(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str,
                   chain: PipelineModel | None = None, required: Sequence[str] = ()) -> DataFrame:
    """Run the per-request aggregate; returns each request's earliest delivery.

    With a fitted ``chain``, every batch's updated requests are scored as
    they arrive: the batch is written once, then scored from the written
    rows into ``<out>-scored``, so the stream step is never recomputed.
    """
    use_scalable_state(spark)
    scored_out = f"{out}-scored"

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{out}/batch_id={batch_id}"
        _flatten(batch).write.mode("overwrite").parquet(path)
        if chain is not None:
            rows = batch.sparkSession.read.parquet(path)
            score(rows, chain, required).write.mode("overwrite").parquet(f"{scored_out}/batch_id={batch_id}")

    run_to_end(deliveries(stream), write, checkpoint, output_mode="update")
    return latest_per_key(read_batches(spark, scored_out if chain is not None else out), KEY)


def run_dedup(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Run the dedup stream and return one row per distinct request."""
    rows = run_deliveries(spark, stream, out, checkpoint)
    return rows.select(KEY, "sent_at", "student_id", "first_received_at", "n_deliveries")


def score(rows: DataFrame, chain: PipelineModel, required: Sequence[str]) -> DataFrame:
    """Rows with ``prediction``; null where a required input is missing or the ratio is undefined."""
    rows = add_study_features(rows)
    ok = all_present(rows, required)
    scored = chain.transform(rows.where(ok)).select(*rows.columns, "prediction")
    unscored = rows.where(~ok).select(*rows.columns, F.lit(None).cast("double").alias("prediction"))
    return scored.unionByName(unscored)


def run_scoring(spark: SparkSession, stream: DataFrame, chain: PipelineModel, required: Sequence[str],
                out: str, checkpoint: str) -> DataFrame:
    """Score every distinct request's earliest delivery; one prediction per request."""
    rows = run_deliveries(spark, stream, out, checkpoint, chain, required)
    return rows.select(KEY, "student_id", "sent_at", "prediction")


def null_profile(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows, nulls and NaNs per column, in the given order, from one aggregate."""
    doubles = {f.name for f in rows.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        aggs.append(F.count_if(F.isnan(c)).alias(f"{c}__nan") if c in doubles else F.lit(0).alias(f"{c}__nan"))
    wide = rows.agg(*aggs)
    parts = F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(c).alias("column"), F.col("__rows").alias("n_rows"),
                 F.col(f"{c}__null").alias("n_null"), F.col(f"{c}__nan").alias("n_nan"))
        for i, c in enumerate(cols)
    ])
    return wide.select(F.explode(parts).alias("p")).select(
        "p.i", "p.column", F.col("p.n_rows").cast("bigint").alias("n_rows"),
        F.col("p.n_null").cast("bigint").alias("n_null"), F.col("p.n_nan").cast("bigint").alias("n_nan"),
    ).orderBy("i").drop("i")


def run_null_profile(spark: SparkSession, stream: DataFrame, cols: Sequence[str], out: str,
                     checkpoint: str) -> DataFrame:
    """Rows, nulls and NaNs per column over each request's earliest delivery."""
    return null_profile(run_deliveries(spark, stream, out, checkpoint), cols)


def level_counts(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Requests per categorical column and value (null included)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])
    long = rows.select(F.explode(pairs).alias("p")).select("p.column", "p.value")
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).cast("bigint").alias("n_stream"))


def run_levels(spark: SparkSession, stream: DataFrame, cols: Sequence[str], out: str, checkpoint: str) -> DataFrame:
    return level_counts(run_deliveries(spark, stream, out, checkpoint), cols)


def drift(train_levels: DataFrame, stream_levels: DataFrame) -> DataFrame:
    """Training and stream counts per (column, value), with codes and an unseen flag.

    Both inputs hold one row per level, so the outer join is bounded by the
    number of levels, not by rows.
    """
    k = train_levels.where(F.col("value").isNull()).select("column", F.col("code").alias("k"))
    cond = (train_levels["column"] == stream_levels["column"]) & train_levels["value"].eqNullSafe(stream_levels["value"])
    both = train_levels.alias("t").join(stream_levels.alias("s"), cond, "full_outer").select(
        F.coalesce("t.column", "s.column").alias("column"),
        F.when(F.col("t.column").isNotNull(), F.col("t.value")).otherwise(F.col("s.value")).alias("value"),
        F.coalesce("t.n", F.lit(0)).cast("bigint").alias("n_train"),
        F.coalesce("s.n_stream", F.lit(0)).cast("bigint").alias("n_stream"),
        F.col("t.code").alias("tcode"),
    )
    out = both.join(F.broadcast(k), "column", "left").where((F.col("n_train") > 0) | (F.col("n_stream") > 0))
    return out.select(
        "column", "value", "n_train", "n_stream",
        F.coalesce("tcode", "k").cast("int").alias("code"),
        ((F.col("n_train") == 0) & F.col("value").isNotNull()).alias("unseen"),
    )


def late_by_day(stream: DataFrame) -> DataFrame:
    """Streaming aggregate per UTC day of sending: deliveries, those more than an hour late, and the longest delay.

    State holds one row per day, so it needs no watermark and drops no
    delivery, however late. Days are cut from the time since 1970, not by the
    session's time zone.
    """
    sent, delay = F.unix_micros("sent_at"), F.unix_micros("received_at") - F.unix_micros("sent_at")
    day = F.date_from_unix_date(F.floor(sent / F.lit(86_400_000_000)).cast("int"))
    return stream.groupBy(day.alias("sent_date")).agg(
        F.count(F.lit(1)).alias("n_deliveries"), F.count_if(delay > 3_600_000_000).alias("n_late"),
        (F.max(delay) / 1e6).alias("max_delay_seconds"),
    )


def run_late_by_day(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Run the aggregate and return each day's final row."""
    use_scalable_state(spark)
    run_to_end(late_by_day(stream), batch_writer(out), checkpoint, output_mode="update")
    return latest_per_key(read_batches(spark, out), "sent_date")
