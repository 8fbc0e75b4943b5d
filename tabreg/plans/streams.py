"""The study's streaming queries, each run to completion over what is available.

Every request is kept once, as its earliest delivery; the profile, drift
and prediction tables are computed over those rows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators import distributions as dist
from tabreg.operators import features as feat
from tabreg.plans.data import complete_records
from tabreg.plans.features import LEVELS_CTE
from tabreg.plans.fitting import ridge
from tabreg.session import work_path
from tabreg.sources.tables import write_table
from tabreg.spec import STUDY
from tabreg.streaming import exports, requests
from tabreg.streaming.runner import table_stream

REQUESTS = "score_requests"
PROFILED = ("school_code",) + tuple(
    c for c in ("Gender", "Race", "ParentalEducation", "SchoolType", "Locale", "Age", "Grade", "SES_Quartile",
                "FreeTime", "GoOut", "TestScore_Math", "TestScore_Reading", "TestScore_Science",
                "AttendanceRate", "StudyHours", "InternetAccess", "Extracurricular", "PartTimeJob",
                "ParentSupport", "Romantic")
)


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each scoring request once, with its earliest delivery and delivery count."""
    out, ckpt = _dirs(spark, "stream_dedup")
    return requests.run_dedup(spark, table_stream(spark, folder, REQUESTS), out, ckpt)


def _profiled_columns(spark: SparkSession, folder: str) -> tuple[str, ...]:
    cols = spark.read.parquet(f"{folder.rstrip('/')}/{REQUESTS}.parquet").columns
    return ("school_code",) + tuple(c for c in cols if c in set(PROFILED) - {"school_code"})


def stream_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Running rows, nulls and NaNs per column of the distinct requests."""
    out, ckpt = _dirs(spark, "stream_null_profile")
    return requests.run_null_profile(spark, table_stream(spark, folder, REQUESTS),
                                     _profiled_columns(spark, folder), out, ckpt)


def scored_requests(spark: SparkSession, folder: str) -> DataFrame:
    fitted = ridge(spark, folder)
    out, ckpt = _dirs(spark, "stream_scoring")
    chain = PipelineModel(fitted.features.stages + [fitted.model])
    return write_table(
        requests.run_scoring(spark, table_stream(spark, folder, REQUESTS), chain, STUDY.feature_columns, out, ckpt),
        f"{out}-predictions",
    )


def stream_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge predictions for every distinct request, written as they arrive."""
    return scored_requests(spark, folder)


def stream_prediction_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """30-bin histogram of the stream's non-null predictions."""
    preds = scored_requests(spark, folder).where(F.col("prediction").isNotNull())
    return dist.histogram(preds, ["prediction"], bins=30)


def stream_category_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Stream category levels against the levels the model was fitted on."""
    train = feat.level_counts(complete_records(spark, folder), STUDY.categorical)
    out, ckpt = _dirs(spark, "stream_levels")
    seen = requests.run_levels(spark, table_stream(spark, folder, REQUESTS), STUDY.categorical, out, ckpt)
    return requests.drift(train, seen)


def stream_late_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries, late ones and the longest delay per day of sending, to size the state of a dedup by watermark."""
    out, ckpt = _dirs(spark, "stream_late_requests")
    return requests.run_late_by_day(spark, table_stream(spark, folder, REQUESTS), out, ckpt)


def csv_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV export lines ingested as a stream of whole files with a checkpoint."""
    base = work_path(spark, "csv_stream")
    lines = table_stream(spark, folder, "student_csv_lines")
    return exports.run_ingest(spark, lines, f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint")


STREAM_DEDUP_SQL = """
SELECT request_id, arg_min(sent_at, received_at) AS sent_at, arg_min(student_id, received_at) AS student_id,
       min(received_at) AS first_received_at, count(*)::BIGINT AS n_deliveries
FROM score_requests GROUP BY request_id
"""

_FIRST_DELIVERY = "SELECT * FROM score_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1"
_DOUBLE_COLUMNS = ("TestScore_Math", "TestScore_Reading", "TestScore_Science", "AttendanceRate", "StudyHours")

STREAM_LATE_REQUESTS_SQL = """
SELECT CAST(sent_at AT TIME ZONE 'UTC' AS DATE) AS sent_date, count(*)::BIGINT AS n_deliveries,
       count(*) FILTER (WHERE received_at > sent_at + INTERVAL 1 HOUR)::BIGINT AS n_late,
       max(epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS max_delay_seconds
FROM score_requests GROUP BY 1
"""

STREAM_NULL_PROFILE_SQL = f"WITH d AS ({_FIRST_DELIVERY})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null, "
    + (f"count(*) FILTER (WHERE isnan({c}))::BIGINT" if c in _DOUBLE_COLUMNS else "0::BIGINT") + " AS n_nan FROM d"
    for c in PROFILED
)

STREAM_CATEGORY_DRIFT_SQL = LEVELS_CTE + f"""
, d AS ({_FIRST_DELIVERY}),
s AS ({chr(10).join(("UNION ALL " if i else "") + f"SELECT '{c}' AS \"column\", {c} AS value FROM d" for i, c in enumerate(STUDY.categorical))}),
sc AS (SELECT "column", value, count(*) AS n_stream FROM s GROUP BY "column", value),
j AS (
  SELECT coalesce(l."column", sc."column") AS "column",
         CASE WHEN l."column" IS NOT NULL THEN l.value ELSE sc.value END AS value,
         coalesce(l.n, 0)::BIGINT AS n_train, coalesce(sc.n_stream, 0)::BIGINT AS n_stream, l.code AS tcode
  FROM levels l FULL OUTER JOIN sc ON l."column" = sc."column" AND l.value IS NOT DISTINCT FROM sc.value
)
SELECT j."column", j.value, j.n_train, j.n_stream, coalesce(j.tcode, ks.k)::INTEGER AS code,
       (j.n_train = 0 AND j.value IS NOT NULL) AS unseen
FROM j JOIN ks USING ("column") WHERE j.n_train > 0 OR j.n_stream > 0
"""
