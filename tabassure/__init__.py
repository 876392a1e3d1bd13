"""tabassure: checking, protecting, analysing and publishing tabular data on Spark.

The library is a set of DataFrame operators (``tabassure.operators``), column
helpers (``tabassure.functions``), readers and writers (``tabassure.sources``),
streaming jobs (``tabassure.streaming``) and ready-made jobs over a folder of
Parquet tables (``tabassure.plans``).  Every job is expressed with the
DataFrame API so that Catalyst prunes columns, pushes filters into the scans
and plans partial aggregation before each shuffle.
"""

__version__ = "0.1.0"
