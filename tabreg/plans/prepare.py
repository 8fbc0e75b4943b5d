"""Derived features, the train/test split, folds, and complete-case selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.operators.cleaning import complete_cases as select_complete
from tabreg.operators.cleaning import invalid_rows
from tabreg.plans.data import complete, prepared, records, with_folds
from tabreg.plans.profile import ROW_KEYS_SQL
from tabreg.functions.derive import add_study_features
from tabreg.session import work_path
from tabreg.sources.tables import write_table
from tabreg.spec import STUDY


def _hash_sql(salt: str) -> str:
    return f"('0x' || substr(md5('{salt}:' || draw_key), 1, 8))::BIGINT"


# Derived columns and the seed-7 split, in SQL (DuckDB dialect).
PREPARED_CTE = f"""
WITH prepared AS (
  SELECT *,
    CASE WHEN TestScore_Reading = 0 THEN NULL
         ELSE ((TestScore_Math + TestScore_Science) / 2) / TestScore_Reading END AS Stem_Ratio,
    (TestScore_Math + TestScore_Reading + TestScore_Science) / 3 AS TestScore_AVG,
    CASE WHEN {_hash_sql('split:7')} / 4294967296e0 < 0.8 THEN 'train' ELSE 'test' END AS split
  FROM ({ROW_KEYS_SQL})
), complete AS (
  SELECT * FROM prepared
  WHERE {' AND '.join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in STUDY.training_columns)}
)
"""


def prepare_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with Stem_Ratio, TestScore_AVG and its split, written as the split table."""
    table = write_table(prepared(spark, folder), work_path(spark, "split_table"))
    return table.select("record_id", "Stem_Ratio", "TestScore_AVG", "split")


PREPARE_TRAINING_TABLE_SQL = PREPARED_CTE + "SELECT record_id, Stem_Ratio, TestScore_AVG, split FROM prepared"


def split_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per split and their share of all rows."""
    counts = prepared(spark, folder).groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("split", "n", (F.col("n") / total).alias("share"))


SPLIT_SIZES_SQL = PREPARED_CTE + """
SELECT split, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER () AS share FROM prepared GROUP BY split
"""


def fold_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Five seeded folds over the complete training rows."""
    train = complete(prepared(spark, folder)).where(F.col("split") == "train")
    return with_folds(train).select("record_id", "fold")


FOLD_ASSIGNMENT_SQL = PREPARED_CTE + f"""
SELECT record_id, ({_hash_sql('fold:7')} % 5)::INTEGER AS fold FROM complete WHERE split = 'train'
"""


def complete_cases(spark: SparkSession, folder: str) -> DataFrame:
    """The 18 training columns of every complete record."""
    df = add_study_features(records(spark, folder))
    return select_complete(df, STUDY.training_columns, keep=["record_id"])


COMPLETE_CASES_SQL = PREPARED_CTE + f"SELECT record_id, {', '.join(STUDY.training_columns)} FROM complete"


def invalid_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Records that fitting must leave out, naming their missing training columns; written as a table."""
    df = add_study_features(records(spark, folder))
    out = invalid_rows(df, STUDY.training_columns, keep=["record_id", "loaded_at"])
    return write_table(out, work_path(spark, "invalid_training_rows"))


INVALID_TRAINING_ROWS_SQL = PREPARED_CTE + """
, flagged AS (
  SELECT record_id, loaded_at, list_filter([{items}], lambda x: x IS NOT NULL) AS bad_columns FROM prepared
)
SELECT * FROM flagged WHERE len(bad_columns) > 0
""".format(items=", ".join(
    f"CASE WHEN {c} IS NULL OR isnan({c}) THEN '{c}' END" for c in STUDY.training_columns))
