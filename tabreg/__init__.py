"""tabreg: regression analytics on Spark DataFrames.

The package turns a table and the roles of its columns into profiles,
samples, train/test splits, feature vectors, fitted regressors, metrics,
ranked coefficients, histograms and density estimates. Every operator
takes and returns DataFrames and runs as Spark SQL or MLlib jobs; only
model-sized results (coefficients, grids, leaderboards) reach the driver.

Layout:
    sources/    readers for tables, CSV exports, file listings, run requests
    functions/  column expressions: derived features, keyed hashes, parsing
    operators/  profiling, sampling, features, models, tuning, distributions
    plans/      the study's named queries, composed from the operators
    streaming/  Structured Streaming jobs over scoring requests and exports
"""

from tabreg.spec import STUDY, FeatureSpec

__all__ = ["FeatureSpec", "STUDY"]
