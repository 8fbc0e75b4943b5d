from tabreg.operators.sampling import by_repetition
from tabreg.plans import quality
from tabreg.plans.data import records
from tests.oracle import assert_same_rows, sql_frame


def test_latest_records_against_pandas(spark, sf001):
    got = quality.latest_records(spark, sf001).toPandas()
    raw = spark.read.parquet(f"{sf001}/student_records.parquet").toPandas()
    assert got["record_id"].is_unique
    assert len(got) == raw["record_id"].nunique()
    latest = raw.sort_values("loaded_at").groupby("record_id").tail(1).set_index("record_id")
    merged = got.set_index("record_id").join(latest[["loaded_at", "GPA"]], rsuffix="_want")
    assert (merged["loaded_at"] == merged["loaded_at_want"]).all()
    same = (merged["GPA"] == merged["GPA_want"]) | (merged["GPA"].isna() & merged["GPA_want"].isna())
    assert same.all()
    counts = raw.groupby("record_id").size()
    assert (got.set_index("record_id")["n_loads"] == counts.reindex(got["record_id"]).values).all()


def test_late_loads_matches_sql(spark, sf001):
    assert_same_rows(quality.late_loads(spark, sf001), sql_frame(sf001, quality.LATE_LOADS_SQL), key=["school_code"])


def test_records_loaded_once_stay_where_they_are(spark, sf0001, monkeypatch):
    rows = records(spark, sf0001)
    parts = []
    monkeypatch.setattr(quality, "by_repetition", lambda *args: parts.append(by_repetition(*args)) or parts[0])
    latest = quality.latest_loads(rows)
    once, several = (part.count() for part in parts[0])
    assert once + several == rows.count() and several < 0.1 * once
    assert latest.count() == rows.select("record_id").distinct().count()
