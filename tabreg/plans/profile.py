"""Profiles of the records and sizing of the study's inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators import profiling
from tabreg.operators.sampling import ROW_KEY, sample_fraction_expr, sample_rows, with_row_keys
from tabreg.plans.data import records
from tabreg.session import work_path
from tabreg.sources import listing, runs
from tabreg.sources.tables import read_table, write_table
from tabreg.spec import STUDY, STUDY_INPUT_COLUMNS

TEXT_COLUMNS = ("student_id", "school_code", "term") + STUDY.categorical


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the study reads, repeated and corrected rows each counted."""
    return profiling.row_count(records(spark, folder))


ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS n_rows FROM student_records"


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls in every column of the records, one pass."""
    return profiling.null_counts(records(spark, folder))


def schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type and null count of every input column, in schema order."""
    return profiling.schema_profile(records(spark, folder))


def label_range(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest GPA: the ends of the ideal-prediction line."""
    return profiling.value_range(records(spark, folder), STUDY.label)


LABEL_RANGE_SQL = """
SELECT min(GPA) FILTER (WHERE NOT isnan(GPA)) AS lo,
       max(GPA) FILTER (WHERE NOT isnan(GPA)) AS hi,
       count(GPA) FILTER (WHERE NOT isnan(GPA))::BIGINT AS n
FROM student_records
"""


def null_counts_by_school(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and nulls of the 21 study columns per school."""
    return profiling.null_counts_by(records(spark, folder), "school_code", STUDY_INPUT_COLUMNS)


def approx_distinct_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct values of each text column, to spot identifier-like columns."""
    return profiling.approx_distinct_counts(records(spark, folder), TEXT_COLUMNS)


def folder_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Files and stored bytes of every input folder (direct children only)."""
    return listing.folder_sizes(read_table(spark, folder, "csv_files"))


FOLDER_SIZES_SQL = """
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, count(*)::BIGINT AS n_files,
       sum(size_bytes)::BIGINT AS size_bytes
FROM csv_files GROUP BY 1
"""


def run_arguments(spark: SparkSession, folder: str) -> DataFrame:
    """Each run request turned into dataset path, seed and mode, or rejected."""
    return runs.run_arguments(read_table(spark, folder, "study_runs"))


RUN_ARGUMENTS_SQL = r"""
WITH parsed AS (
  SELECT run_id, user_name, dataset,
         seed_arg IS NULL OR regexp_full_match(trim(seed_arg), '[+-]?[0-9]+') AS seed_ok,
         mode_arg IS NULL OR regexp_full_match(trim(mode_arg), '[+-]?[0-9]+') AS mode_ok,
         CASE WHEN regexp_full_match(trim(seed_arg), '[+-]?[0-9]+') THEN TRY_CAST(trim(seed_arg) AS DECIMAL(38,0)) END AS seed_v,
         CASE WHEN regexp_full_match(trim(mode_arg), '[+-]?[0-9]+') THEN TRY_CAST(trim(mode_arg) AS DECIMAL(38,0)) END AS mode_v,
         seed_arg, mode_arg
  FROM study_runs
), resolved AS (
  SELECT *, coalesce(dataset, 'input/student.csv') AS p0 FROM parsed
)
SELECT run_id,
       regexp_replace(CASE WHEN starts_with(p0, 'hdfs://') OR starts_with(p0, '/') THEN p0
                           ELSE 'hdfs:///user/' || user_name || '/' || p0 END, '/$', '') AS resolved_path,
       CASE WHEN seed_ok AND mode_ok THEN
         (CASE WHEN seed_arg IS NULL THEN 7 WHEN seed_v BETWEEN 0 AND 4294967295 THEN seed_v ELSE 7 END)::BIGINT
       END AS seed,
       CASE WHEN seed_ok AND mode_ok THEN
         (CASE WHEN mode_arg IS NULL THEN 2 WHEN mode_v BETWEEN 1 AND 3 THEN mode_v ELSE 2 END)::INTEGER
       END AS mode,
       CASE WHEN seed_ok AND mode_ok THEN 'ok' ELSE 'rejected' END AS status
FROM resolved
"""


def dataset_size_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Stored size and sampling fraction of every accepted run's dataset."""
    return runs.dataset_size_plan(read_table(spark, folder, "study_runs"), read_table(spark, folder, "csv_files"))


def _total_size(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv_files").agg(F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("s"))


def sampled_records(spark: SparkSession, folder: str, seed: int = 7, target_mb: float = 40.0) -> DataFrame:
    """Records kept with the fraction implied by the listing's total size.

    The fraction is a scalar subquery over the listing, evaluated once inside
    the same plan.
    """
    fraction = _total_size(spark, folder).select(sample_fraction_expr(F.col("s"), target_mb)).scalar()
    return sample_rows(with_row_keys(records(spark, folder), STUDY.key), fraction, seed=seed, key=ROW_KEY).drop(ROW_KEY)


def sample_to_size(spark: SparkSession, folder: str) -> DataFrame:
    """Records cut to about 40 MiB by the stored input size, seed 7."""
    return sampled_records(spark, folder).select("record_id", "school_code", "GPA", "loaded_at")


def sampled_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and nulls per column of the ~40 MiB sample, written as a table."""
    out = profiling.schema_profile(sampled_records(spark, folder), with_rows=True)
    return write_table(out, work_path(spark, "sampled_profile"))


# Columns of student_records with their SQL type names, in schema order.
RECORD_COLUMNS = (
    ("record_id", "bigint"), ("student_id", "string"), ("school_code", "string"), ("term", "string"),
    ("Gender", "string"), ("Race", "string"), ("ParentalEducation", "string"), ("SchoolType", "string"),
    ("Locale", "string"), ("Age", "int"), ("Grade", "int"), ("SES_Quartile", "int"),
    ("TestScore_Math", "double"), ("TestScore_Reading", "double"), ("TestScore_Science", "double"),
    ("AttendanceRate", "double"), ("StudyHours", "double"), ("FreeTime", "int"), ("GoOut", "int"),
    ("InternetAccess", "int"), ("Extracurricular", "int"), ("PartTimeJob", "int"), ("ParentSupport", "int"),
    ("Romantic", "int"), ("GPA", "double"), ("loaded_at", "timestamp"),
)

NULL_COUNTS_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS {c}" for c, _ in RECORD_COLUMNS) + " FROM student_records"


def _profile_sql(source: str, with_rows: bool) -> str:
    rows = ", (SELECT count(*) FROM src)::BIGINT AS n_rows" if with_rows else ""
    parts = [
        f"SELECT {i + 1}::INTEGER AS position, '{c}' AS \"column\", '{t}' AS data_type{rows}, "
        f"(SELECT count(*) FROM src WHERE {c} IS NULL)::BIGINT AS null_count"
        for i, (c, t) in enumerate(RECORD_COLUMNS)
    ]
    return f"WITH src AS ({source})\n" + "\nUNION ALL\n".join(parts)


SCHEMA_PROFILE_SQL = _profile_sql("SELECT * FROM student_records", with_rows=False)

NULL_COUNTS_BY_SCHOOL_SQL = "WITH wide AS (SELECT school_code, count(*) AS n_rows, " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in STUDY_INPUT_COLUMNS
) + " FROM student_records GROUP BY school_code)\n" + "\nUNION ALL\n".join(
    f"SELECT school_code, '{c}' AS \"column\", n_rows::BIGINT AS n_rows, {c}::BIGINT AS n_null FROM wide"
    for c in STUDY_INPUT_COLUMNS
)

ROW_KEYS_SQL = f"""
SELECT * EXCLUDE (number), record_id || CASE WHEN number = 1 THEN '' ELSE ':' || number END AS draw_key FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at NULLS FIRST,
    {', '.join(f"{c} NULLS FIRST" for c, _ in RECORD_COLUMNS if c not in ('record_id', 'loaded_at'))}) AS number
  FROM student_records)
"""

SAMPLE_SOURCE_SQL = f"""
SELECT r.* EXCLUDE (draw_key) FROM ({ROW_KEYS_SQL}) r,
  (SELECT CASE WHEN coalesce(sum(size_bytes), 0) <= 0 THEN 1e0
               ELSE least(40 * 1048576e0 / sum(size_bytes), 1e0) END AS f FROM csv_files) s
WHERE ('0x' || substr(md5('sample:7:' || r.draw_key), 1, 8))::BIGINT / 4294967296e0 < s.f
"""

SAMPLE_TO_SIZE_SQL = f"SELECT record_id, school_code, GPA, loaded_at FROM ({SAMPLE_SOURCE_SQL})"

SAMPLED_PROFILE_SQL = "SELECT position, \"column\", data_type, n_rows, null_count FROM (" + _profile_sql(
    SAMPLE_SOURCE_SQL, with_rows=True) + ")"

DATASET_SIZE_PLAN_SQL = f"""
WITH args AS ({RUN_ARGUMENTS_SQL}),
ok AS (SELECT run_id, resolved_path AS p FROM args WHERE status = 'ok'),
m AS (
  SELECT ok.run_id, count(f.file_id)::BIGINT AS n_files, coalesce(sum(f.size_bytes), 0)::BIGINT AS size_bytes
  FROM ok LEFT JOIN csv_files f ON f.path = ok.p OR starts_with(f.path, ok.p || '/')
  GROUP BY ok.run_id
)
SELECT run_id, n_files, size_bytes,
       CASE WHEN size_bytes = 0 THEN 1e0 ELSE least(40 * 1048576e0 / size_bytes, 1e0) END AS fraction
FROM m
"""
