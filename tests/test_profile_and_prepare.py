import pytest

from tabreg.plans import prepare, profile
from tests.oracle import assert_same_rows, sql_frame

EXACT = [
    (profile.row_count, profile.ROW_COUNT_SQL, None),
    (profile.label_range, profile.LABEL_RANGE_SQL, None),
    (profile.folder_sizes, profile.FOLDER_SIZES_SQL, ["folder"]),
    (profile.run_arguments, profile.RUN_ARGUMENTS_SQL, ["run_id"]),
    (prepare.prepare_training_table, prepare.PREPARE_TRAINING_TABLE_SQL, None),
    (prepare.split_sizes, prepare.SPLIT_SIZES_SQL, ["split"]),
    (prepare.fold_assignment, prepare.FOLD_ASSIGNMENT_SQL, None),
    (prepare.complete_cases, prepare.COMPLETE_CASES_SQL, None),
    (prepare.invalid_training_rows, prepare.INVALID_TRAINING_ROWS_SQL, None),
]


@pytest.mark.parametrize("query,sql,key", EXACT, ids=[q.__name__ for q, _, _ in EXACT])
def test_matches_result_sql(spark, sf001, query, sql, key):
    assert_same_rows(query(spark, sf001), sql_frame(sf001, sql), key=key)


def test_distinct_level_estimates_within_tolerance(spark, sf001):
    from pyspark.sql import functions as F

    rows = spark.read.parquet(f"{sf001}/student_records.parquet")
    got = {r["column"]: r["n_distinct_approx"] for r in profile.approx_distinct_levels(spark, sf001).collect()}
    exact = rows.agg(*[F.count_distinct(c).alias(c) for c in got]).first().asDict()
    for c, n in got.items():
        limit = 1 if exact[c] < 20 else 0.05 * exact[c]
        assert abs(n - exact[c]) <= limit, (c, n, exact[c])
