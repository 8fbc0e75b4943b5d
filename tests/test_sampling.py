"""Keyed samples, splits and folds: stable, disjoint and of the right size."""

import math

from pyspark.sql import functions as F

from tabreg.operators import sampling
from tabreg.operators.sampling import ROW_KEY, by_repetition, numbered, sample_fraction, train_test_split, with_row_keys
from tabreg.operators.tuning import spread
from tabreg.plans import prepare
from tabreg.plans.data import records
from tabreg.sources.tables import read_table


def test_fraction_cases():
    mib = 1048576
    assert sample_fraction(160 * mib) == 0.25
    assert sample_fraction(10 * mib) == 1.0
    assert sample_fraction(0) == 1.0


def test_split_stable_under_repartitioning(spark, sf001):
    df = records(spark, sf001).select("record_id")
    a = train_test_split(df, key="record_id").select("record_id", "split")
    b = train_test_split(df.repartition(7), key="record_id").select("record_id", "split")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repeated_rows_are_drawn_each_for_itself(spark):
    # Made-up records, each loaded four times: two copies and two corrections.
    rows = spark.range(2000).select(F.col("id").alias("record_id"), F.explode(F.array(*map(F.lit, [1.0, 1.0, 2.0, None]))).alias("GPA"),
                                    F.lit("2024-01-01").alias("loaded_at"))

    def drawn(df):
        return train_test_split(with_row_keys(df, "record_id"), key=ROW_KEY).drop(ROW_KEY)

    first = drawn(rows)
    shares = {r["n"]: r["count"] / 2000 for r in first.groupBy("record_id").agg(F.count_if(F.col("split") == "train").alias("n")).groupBy("n").count().collect()}
    for n in range(1, 5):
        assert abs(shares[n] - math.comb(4, n) * 0.8**n * 0.2 ** (4 - n)) < 0.05
    again = drawn(rows.repartition(7))
    assert first.exceptAll(again).count() == 0


def test_only_rows_with_repeated_keys_are_sorted(spark, monkeypatch):
    # Made-up records, of which every tenth is loaded twice.
    loads = F.when(F.col("id") % 10 == 0, F.array(F.lit("a"), F.lit("b"))).otherwise(F.array(F.lit("a")))
    rows = spark.range(1000).select(F.col("id").alias("record_id"), F.explode(loads).alias("loaded_at"))
    sorted_rows = []
    monkeypatch.setattr(sampling, "numbered", lambda df, key: sorted_rows.append(df.count()) or numbered(df, key))
    few = with_row_keys(rows, "record_id")
    monkeypatch.setattr(sampling, "BROADCAST_KEYS", 99)
    many = with_row_keys(rows, "record_id")
    assert sorted_rows == [200, 1100]
    assert few.count() == 1100 == few.select(ROW_KEY).distinct().count() and few.exceptAll(many).isEmpty()


def test_keys_are_not_counted_again_when_rows_are_read(spark):
    # Made-up records, of which every tenth is loaded twice.
    rows = spark.range(100).select(F.explode(F.when(F.col("id") % 10 == 0, F.array("id", "id")).otherwise(F.array("id"))).alias("record_id"))
    once, several = by_repetition(rows, "record_id")
    assert (once.count(), several.count()) == (90, 20)
    assert not any("Aggregate" in part._jdf.queryExecution().optimizedPlan().toString() for part in (once, several))


def test_split_share_within_bound(spark, sf001):
    rows = {r["split"]: r["n"] for r in prepare.split_sizes(spark, sf001).collect()}
    n = sum(rows.values())
    assert n == records(spark, sf001).count()
    assert abs(rows["train"] / n - 0.8) <= 4 * math.sqrt(0.16 / n)


def test_folds_balanced(spark, sf001):
    folds = prepare.fold_assignment(spark, sf001).groupBy("fold").count().collect()
    n = sum(r["count"] for r in folds)
    assert sorted(r["fold"] for r in folds) == [0, 1, 2, 3, 4]
    for r in folds:
        assert abs(r["count"] - n / 5) <= 4 * math.sqrt(0.16 * n) + 1


def test_sample_size_within_bound(spark, sf001):
    from tabreg.plans.profile import sample_to_size

    n = records(spark, sf001).count()
    s = read_table(spark, sf001, "csv_files").agg(F.sum("size_bytes")).first()[0]
    f = min(40 * 1048576 / s, 1.0)
    k = sample_to_size(spark, sf001).count()
    assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def test_parts_of_a_spread_table_grow_with_its_splits(spark):
    one, several = (spread(spark.range(0, 100, 1, splits)).rdd.getNumPartitions() for splits in (1, 6))
    assert several == 6 * one
