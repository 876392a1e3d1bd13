"""Ready-made jobs over a folder of Parquet tables.

Each job is a function ``(spark, root) -> DataFrame`` that reads the tables it
needs from ``root`` and binds the generic operators to their columns.
"""
