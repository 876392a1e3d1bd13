"""Reading tables: Parquet by default, CSV or text with a header, typed or as delivered."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, path: str, as_text: bool = False) -> DataFrame:
    """Read ``.parquet``, or ``.csv`` / ``.txt`` with a header and inferred types.

    With ``as_text`` every CSV column stays the text that was delivered, and an
    empty cell is null.  Any other suffix is an error, so a typo in a path never
    reads the wrong format.
    """
    lower = path.lower().rstrip("/")
    if lower.endswith(".parquet"):
        return spark.read.parquet(path)
    if lower.endswith(".csv") or lower.endswith(".txt"):
        df = spark.read.csv(path, header=True, inferSchema=not as_text, escape='"', multiLine=True)
        return df.select(*[F.nullif(df[f"`{c}`"], F.lit("")).alias(c) for c in df.columns]) if as_text else df
    raise ValueError(f"unsupported table format: {path}")


def utc_time(text: Column, formats: Sequence[str]) -> Column:
    """A UTC time written in one of several formats, outer white space aside; null if in none of them."""
    bare = F.concat(F.regexp_replace(text, r"^\s+|\s+$", ""), F.lit("Z"))
    return F.coalesce(*[F.try_to_timestamp(bare, F.lit(f"{form}X")) for form in formats])


def quarantine(df: DataFrame, reasons: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Part rows by what is wrong with them: ``(good, bad)``.

    ``reasons`` maps a reason to the condition that rules a row out.  Bad rows
    get a column ``reasons`` with all that hold.
    """
    found = F.array_compact(F.array(*[F.when(rule, F.lit(reason)) for reason, rule in reasons.items()]))
    marked = df.withColumn("reasons", found)
    return marked.where(F.size("reasons") == 0).drop("reasons"), marked.where(F.size("reasons") > 0)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
