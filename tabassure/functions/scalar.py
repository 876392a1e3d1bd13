"""Row-level features written as built-in expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabassure.functions.guarded import col


def band_score(score, cuts, labels, clamp=(0.0, 0.99)) -> tuple[Column, Column]:
    """Clamp a score, then band it with inclusive lower cuts.

    ``labels`` has one more entry than ``cuts``: the label below the first cut,
    then one label per cut.  A null score stays null with a null band.
    Returns ``(clamped, band)``.
    """
    s = col(score)
    lo, hi = clamp
    clamped = F.when(s.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.greatest(s, F.lit(lo)), F.lit(hi)))
    band = F.when(clamped.isNull(), F.lit(None).cast("string"))
    for cut, label in sorted(zip(cuts, labels[1:]), key=lambda p: -p[0]):
        band = band.when(clamped >= F.lit(cut), F.lit(label))
    return clamped, band.otherwise(F.lit(labels[0]))


def heat_index(temp, humidity, threshold=26.0, slope=0.045, pivot=40.0) -> Column:
    """``temp + (humidity - pivot) * slope`` rounded to 1 dp where ``temp`` is above
    the threshold, else ``temp``; null when a needed input is null."""
    t, h = col(temp), col(humidity)
    return (F.when(t.isNull(), F.lit(None).cast("double"))
            .when(t > F.lit(threshold), F.round(t + (h - F.lit(pivot)) * F.lit(slope), 1))
            .otherwise(t))


def composite_index(components) -> tuple[Column, Column]:
    """Row-wise mean of the non-null component columns and how many were used."""
    arr = F.array_compact(F.array(*[col(c).cast("double") for c in components]))
    used = F.size(arr).cast("long")
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    return F.try_divide(total, used), used


def calendar_features(df: DataFrame, date_col: str, season=(6, 9)) -> DataFrame:
    """Month start, weekday (Monday is 0), weekend, month end, quarter end, day of
    year, in-season flag and ISO text of a date column."""
    d = F.col(date_col)
    month = F.month(d)
    last = F.last_day(d)
    return df.select(
        d.alias(date_col),
        F.trunc(d, "month").alias("month_start"),
        F.weekday(d).cast("int").alias("weekday"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        (d == last).alias("is_month_end"),
        ((d == last) & month.isin(3, 6, 9, 12)).alias("is_quarter_end"),
        F.dayofyear(d).cast("int").alias("day_of_year"),
        month.between(season[0], season[1]).alias("in_season"),
        F.date_format(d, "yyyy-MM-dd").alias("iso_date"),
    )


def word_count(text) -> Column:
    """Whitespace-separated non-empty tokens; 0 for empty text, null for null."""
    t = col(text)
    return F.when(t.isNull(), F.lit(None).cast("long")).otherwise(
        F.regexp_count(t, F.lit(r"(?U)\S+")).cast("long"))


def slug(text) -> Column:
    """Lower-case text with each run of characters other than a-z and 0-9 turned
    into one hyphen, trimmed of hyphens."""
    s = F.regexp_replace(F.lower(col(text)), r"[^a-z0-9]+", "-")
    return F.regexp_replace(s, r"^-+|-+$", "")


def first_clause(text) -> Column:
    """Text before the first comma; the whole text when there is none."""
    return F.substring_index(col(text), ",", 1)


def padded_digits(text, width: int) -> Column:
    """The digits of an identifier, left-padded with zeros to ``width``."""
    digits = F.regexp_replace(col(text), r"[^0-9]", "")
    return F.when(F.length(digits) >= width, digits).otherwise(F.lpad(digits, width, "0"))


def text_features(df: DataFrame, text_col: str, id_col: str, width: int = 12) -> DataFrame:
    """Word count, length, slug, leading phrase and zero-padded identifier."""
    t = F.col(text_col)
    return df.select(
        F.col(id_col),
        word_count(t).alias("word_count"),
        F.char_length(t).cast("long").alias("char_length"),
        slug(t).alias("slug"),
        first_clause(t).alias("first_clause"),
        padded_digits(F.col(id_col), width).alias("short_id"),
    )
