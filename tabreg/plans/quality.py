"""Record-quality reports: corrected records and late loads.

Exports repeat loads (exact copies) and corrections (same record_id, later
loaded_at, changed values). ``latest_records`` resolves both to one row per
record; ``late_loads`` measures how long after their term rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators.sampling import by_repetition
from tabreg.plans.data import records

# A term ``YYYY-S1`` ends on 30 June of YYYY and ``YYYY-S2`` on 31 December.
TERM_END_MONTH = {"S1": 6, "S2": 12}
LATE_MONTHS = 3


def latest_loads(rows: DataFrame, with_count: bool = False) -> DataFrame:
    """One row per record_id: the latest load, and of loads at the same time the greatest by the columns in table order.

    ``with_count`` adds the number of a record's loads as ``n_loads``. Records
    that were loaded once stay where they are; the others take one shuffle, in
    which each key holds only its own few loads.
    """
    once, several = by_repetition(rows, "record_id")
    others = [c for c in rows.columns if c != "record_id"]
    latest = F.max(F.struct("loaded_at", F.struct(*others).alias("row"))).alias("latest_")
    found = several.groupBy("record_id").agg(latest, F.count(F.lit(1)).alias("n_loads")).select("record_id", "latest_.row.*", "n_loads")
    every = once.withColumn("n_loads", F.lit(1).cast("bigint")).unionByName(found)
    return every.select("record_id", *others, *(["n_loads"] if with_count else []))


def latest_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record_id, so corrections replace what they correct, with the number of its loads."""
    return latest_loads(records(spark, folder), with_count=True)


def term_end(term: F.Column) -> F.Column:
    """Last day of a ``YYYY-S1``/``YYYY-S2`` term, as a timestamp at the end of that day."""
    year = F.substring(term, 1, 4).try_cast("int")
    month = F.when(F.substring(term, 6, 2) == "S1", F.lit(TERM_END_MONTH["S1"])) \
        .when(F.substring(term, 6, 2) == "S2", F.lit(TERM_END_MONTH["S2"]))
    first_of_next = F.add_months(F.make_date(year, month, F.lit(1)), 1)
    return F.to_timestamp(first_of_next)


def late_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Per school: rows, rows loaded more than three months after their term ended, and their share."""
    df = records(spark, folder)
    late = F.col("loaded_at") > F.to_timestamp(F.add_months(F.to_date(term_end(F.col("term"))), LATE_MONTHS))
    out = df.groupBy("school_code").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(late).alias("n_late"),
    )
    return out.select("school_code", F.col("n_rows").cast("bigint"), F.col("n_late").cast("bigint"),
                      (F.col("n_late") / F.col("n_rows")).alias("late_share"))


LATE_LOADS_SQL = """
WITH t AS (
  SELECT school_code, loaded_at,
         make_date(TRY_CAST(substr(term, 1, 4) AS INTEGER),
                   CASE substr(term, 6, 2) WHEN 'S1' THEN 6 WHEN 'S2' THEN 12 END, 1) AS m
  FROM student_records
)
SELECT school_code, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE loaded_at > (m + INTERVAL 4 MONTH)::TIMESTAMP)::BIGINT AS n_late,
       count(*) FILTER (WHERE loaded_at > (m + INTERVAL 4 MONTH)::TIMESTAMP) / count(*) AS late_share
FROM t GROUP BY school_code
"""
