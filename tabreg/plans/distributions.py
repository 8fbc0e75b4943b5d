"""Distribution tables behind the study's charts: histograms and densities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabreg.operators import distributions as dist
from tabreg.plans.prepare import PREPARED_CTE
from tabreg.plans.data import complete_records
from tabreg.spec import STUDY


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """30-bin counts of the 18 training columns over complete records."""
    return dist.histogram(complete_records(spark, folder), STUDY.training_columns, bins=30)


def kde_1d(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian density curves of the 18 training columns over complete records."""
    return dist.kde_1d(complete_records(spark, folder), STUDY.training_columns, grid=200, bins=30)


def score_gpa_density(spark: SparkSession, folder: str) -> DataFrame:
    """Joint density of mean test score and GPA, in 100 levels with the lowest 5% hidden."""
    return dist.kde_2d(complete_records(spark, folder), "TestScore_AVG", STUDY.label)


def _long_sql(cols) -> str:
    return "\nUNION ALL\n".join(f"SELECT '{c}' AS \"column\", {c}::DOUBLE AS v FROM complete" for c in cols)


HISTOGRAM_SQL = PREPARED_CTE + f"""
, vals AS ({_long_sql(STUDY.training_columns)}),
st AS (SELECT "column", min(v) AS a, max(v) AS b FROM vals GROUP BY "column"),
binned AS (
  SELECT vals."column", CASE WHEN a < b THEN least(30, floor(30 * (v - a) / (b - a))::INTEGER + 1) ELSE 1 END AS bin
  FROM vals JOIN st USING ("column")
),
counts AS (SELECT "column", bin, count(*) AS c FROM binned GROUP BY "column", bin),
bins AS (
  SELECT "column", a, b, i::INTEGER AS bin FROM st, generate_series(1, 30) g(i) WHERE a < b
  UNION ALL SELECT "column", a, b, 1 FROM st WHERE a = b
)
SELECT bins."column", bins.bin,
       CASE WHEN a < b THEN a + (bins.bin - 1) * (b - a) / 30e0 ELSE a END AS lo,
       CASE WHEN a < b THEN a + bins.bin * (b - a) / 30e0 ELSE a END AS hi,
       coalesce(c, 0)::BIGINT AS n
FROM bins LEFT JOIN counts USING ("column", bin)
"""

KDE_1D_SQL = PREPARED_CTE + f"""
, vals AS ({_long_sql(STUDY.training_columns)}),
st AS (
  SELECT "column", count(*) AS n, min(v) AS a, max(v) AS b, stddev_samp(v) * pow(count(*), -0.2) AS h
  FROM vals GROUP BY "column" HAVING count(*) >= 2 AND stddev_samp(v) > 0
),
w AS (SELECT "column", v, count(*) AS w FROM vals GROUP BY "column", v),
grid AS (SELECT "column", n, a, b, h, j::INTEGER AS j, a + j * (b - a) / 199e0 AS x FROM st, generate_series(0, 199) g(j)),
k AS (
  SELECT grid."column", grid.j, sum(w.w * exp(-0.5 * ((grid.x - w.v) / grid.h) ^ 2)) AS s
  FROM grid JOIN w USING ("column") GROUP BY grid."column", grid.j
)
SELECT grid."column", grid.j, grid.x, k.s / (grid.n * grid.h * sqrt(2 * pi())) AS density,
       k.s / (grid.n * grid.h * sqrt(2 * pi())) * grid.n * (grid.b - grid.a) / 30e0 AS scaled_count
FROM grid JOIN k USING ("column", j)
"""
