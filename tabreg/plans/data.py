"""Loading and preparing the student records shared by the study's queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.derive import add_study_features
from tabreg.functions.predicates import all_present
from tabreg.operators.sampling import ROW_KEY, assign_folds, train_test_split, with_row_keys
from tabreg.operators.tuning import spread
from tabreg.session import work_path
from tabreg.sources.tables import read_table, write_table
from tabreg.spec import STUDY

RECORDS = "student_records"


def records(spark: SparkSession, folder: str, for_fitting: bool = False) -> DataFrame:
    """The records table.

    ``for_fitting`` spreads it over the cores when its files give fewer
    splits: model fits make several passes, while one-pass aggregates are
    better served by the scan as it is.
    """
    scan = read_table(spark, folder, RECORDS)
    return spread(scan, STUDY.key) if for_fitting else scan


def prepared(spark: SparkSession, folder: str, seed: int = 7, for_fitting: bool = False) -> DataFrame:
    """Records with the two engineered features and the seeded train/test split, drawn for each row by itself."""
    rows = with_row_keys(records(spark, folder, for_fitting), STUDY.key)
    return train_test_split(add_study_features(rows), seed=seed, key=ROW_KEY)


def complete(df: DataFrame) -> DataFrame:
    """Rows usable for fitting: all 18 training columns non-null and not NaN."""
    return df.where(all_present(df, STUDY.training_columns))


def complete_records(spark: SparkSession, folder: str) -> DataFrame:
    """Complete records with the engineered features, laid out for model fits."""
    return complete(add_study_features(records(spark, folder, for_fitting=True)))


def keyed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Complete records with the columns that fits read and a key for each row, stored once.

    Giving every row its key takes a shuffle of the whole table, which each
    pass over the rows would repeat.
    """
    rows = complete(add_study_features(with_row_keys(records(spark, folder), STUDY.key)))
    columns = [STUDY.key, ROW_KEY, *STUDY.categorical, *STUDY.dense_columns, STUDY.label]
    return write_table(rows.select(*columns), work_path(spark, "keyed_records"))


def split_rows(rows: DataFrame, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Train and test rows of keyed records under the seeded split."""
    drawn = train_test_split(rows, seed=seed, key=ROW_KEY)
    return drawn.where(F.col("split") == "train"), drawn.where(F.col("split") == "test")


def complete_split(spark: SparkSession, folder: str, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Complete train and test rows under the seeded split."""
    return split_rows(keyed_records(spark, folder), seed)


def with_folds(train: DataFrame, seed: int = 7, folds: int = 5) -> DataFrame:
    return assign_folds(train, folds=folds, seed=seed, key=ROW_KEY if ROW_KEY in train.columns else STUDY.key)
