"""Writing intermediate tables to the cluster's shared folder, and reading them again."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tabassure.session import fresh_path


def written(df: DataFrame, kind: str) -> DataFrame:
    """``df`` as a Parquet table in the folder named by ``spark.checkpoint.dir``.

    Later steps read the table instead of repeating the work, also after an
    executor is lost.
    """
    path = fresh_path(df.sparkSession, kind)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary(df: DataFrame, kind: str) -> Iterator[DataFrame]:
    """``df`` as a table that is deleted at the end of the block.  What is made from it must be written by then."""
    spark = df.sparkSession
    path = fresh_path(spark, kind)
    df.write.option("compression", "zstd").parquet(path)
    yield spark.read.schema(df.schema).parquet(path)
    own = spark._jvm.org.apache.hadoop.fs.Path(path)
    own.getFileSystem(spark._jsc.hadoopConfiguration()).delete(own, True)
