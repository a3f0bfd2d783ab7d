"""Forward fill and as-of lookup over daily series, without one task per series.

A window partitioned by ticker alone would put a ticker's whole history in one
task, and one issuer can hold a tenth of all price rows. Instead each series is
cut into calendar months: the fill runs inside (series, month) partitions, which
hold at most a month of days each, and a value carried in from earlier months
comes from a small table with one row per (series, month). The result is the
same as an unbounded ``last(ignorenulls=True)`` over the whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SERIES, _BUCKET = "__series", "__month"


def fill_forward(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_cols: Sequence[str],
    order_cols: Sequence[str] = (),
) -> DataFrame:
    """Replace each value column by its last non-null value on or before the row.

    Rows are ordered by ``date_col`` and then ``order_cols`` within each series
    given by ``keys``; NULL keys form a series of their own. Leading gaps stay
    NULL. Rows with a NULL date are returned with NULL values. Other columns pass
    through unchanged.
    """
    keys = list(keys)
    order = [F.col(date_col)] + [F.col(c) for c in order_cols]
    # The series and month are never NULL, so windows, groups and the join below
    # are all clustered by them, and the rows are shuffled once.
    bucket = {
        _SERIES: F.struct(*keys),
        _BUCKET: F.coalesce(F.trunc(F.col(date_col), "month"), F.lit("0001-01-01").cast("date")),
    }
    in_month = Window.partitionBy(_SERIES, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    filled = df.withColumns(bucket).select(
        *[F.col(c) for c in df.columns if c not in value_cols],
        _SERIES, _BUCKET,
        *[F.last(F.col(v), ignorenulls=True).over(in_month).alias(v) for v in value_cols],
    )

    # Last value of each month, then the value carried out of it into the months after it.
    dated = df.where(F.col(date_col).isNotNull()).withColumns(bucket)
    rank = F.struct(*order) if order_cols else order[0]
    month_last = dated.groupBy(_SERIES, _BUCKET).agg(
        *[F.max_by(F.col(v), F.when(F.col(v).isNotNull(), rank)).alias(v) for v in value_cols]
    )
    by_month = Window.partitionBy(_SERIES).orderBy(_BUCKET)
    upto = by_month.rowsBetween(Window.unboundedPreceding, 0)
    carry = month_last.select(
        _SERIES,
        F.col(_BUCKET).alias("__from"),
        F.lead(_BUCKET).over(by_month).alias("__to"),
        *[F.last(F.col(v), ignorenulls=True).over(upto).alias(f"__carry_{v}") for v in value_cols],
    ).where(F.col("__to").isNotNull())
    months = F.expr("sequence(add_months(__from, 1), __to, interval 1 month)")
    carry = carry.select(_SERIES, F.explode(months).alias(_BUCKET), *[f"__carry_{v}" for v in value_cols])
    is_dated = F.col(date_col).isNotNull()
    return filled.join(carry, [_SERIES, _BUCKET], "left").select(
        *[F.when(is_dated, F.coalesce(c, f"__carry_{c}")).alias(c) if c in value_cols else F.col(c) for c in df.columns]
    )


def fill_days(df: DataFrame, keys: Sequence[str], date_col: str, value_cols: Sequence[str]) -> DataFrame:
    """Fill series forward and add the calendar days they lack, from each series' first day to its last.

    ``df`` has one row per series and day, and no NULL date. Each row stands for its day and for the missing
    ones up to the next row, where columns other than the keys and values are NULL. So the rows are shuffled once, and
    no calendar is made to be joined with them.
    """
    keys = list(keys)
    bucket = {_SERIES: F.struct(*keys), _BUCKET: F.trunc(F.col(date_col), "month")}
    rows = df.withColumns(bucket)
    in_month = Window.partitionBy(_SERIES, _BUCKET).orderBy(date_col)
    upto = in_month.rowsBetween(Window.unboundedPreceding, 0)
    filled = rows.select(
        *[F.last(c, ignorenulls=True).over(upto).alias(c) if c in value_cols else F.col(c) for c in df.columns],
        _SERIES, _BUCKET, F.lead(date_col).over(in_month).alias("__next"),
    )
    # One row per series and month: what earlier months carry into it, and where the next one begins.
    months = rows.groupBy(_SERIES, _BUCKET).agg(
        F.min(date_col).alias("__first"), *[F.max_by(v, F.when(F.col(v).isNotNull(), F.col(date_col))).alias(v) for v in value_cols]
    )
    by_month = Window.partitionBy(_SERIES).orderBy(_BUCKET)
    before = by_month.rowsBetween(Window.unboundedPreceding, -1)
    months = months.select(
        _SERIES, _BUCKET, F.lead("__first").over(by_month).alias("__next_first"),
        *[F.last(v, ignorenulls=True).over(before).alias(f"__carry_{v}") for v in value_cols],
    )
    next_day = F.coalesce("__next", "__next_first")
    days = F.when(next_day.isNotNull(), F.sequence(F.col(date_col), F.date_sub(next_day, 1))).otherwise(F.array(date_col))
    spread = filled.join(months, [_SERIES, _BUCKET]).select("*", F.explode(days).alias("__day"))
    own = F.col("__day") == F.col(date_col)
    column = lambda c: (
        F.col("__day") if c == date_col else F.col(c) if c in keys
        else F.coalesce(c, f"__carry_{c}") if c in value_cols else F.when(own, F.col(c))
    )
    return spread.select(*[column(c).alias(c) for c in df.columns])


def asof_lookup(
    observations: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    obs_date: str,
    probe_date: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """For each distinct probe (keys, date), the last non-null value of each column on or before it.

    ``observations`` holds (keys, obs_date, values); each value column is looked
    up on its own, so a column missing on a day falls back to its own earlier
    value. Returns (keys, probe_date, values) with one row per distinct probe.
    Observations on the probe's own date count.
    """
    keys = list(keys)
    wanted = probes.select(*keys, F.col(probe_date).alias("__day")).where("__day is not null").distinct()
    wanted = wanted.withColumn(_SERIES, F.struct(*keys))
    # An observation counts for the first probe on or after it. So each task keeps one row per probe, and only these are shuffled.
    upto = Window.partitionBy(_SERIES).orderBy("__day")
    spans = wanted.select(_SERIES, "__day", F.lag("__day").over(upto).alias("__after"))
    in_span = (F.col(obs_date) <= F.col("__day")) & (F.col("__after").isNull() | (F.col(obs_date) > F.col("__after")))
    near = observations.select(F.struct(*keys).alias(_SERIES), obs_date, *value_cols).join(spans, _SERIES).where(in_span)
    latest = near.groupBy(_SERIES, "__day").agg(
        *[F.max_by(v, F.when(F.col(v).isNotNull(), F.col(obs_date))).alias(v) for v in value_cols]
    )
    # What a probe lacks, it takes from the one before it.
    upto = upto.rowsBetween(Window.unboundedPreceding, 0)
    return wanted.join(latest, [_SERIES, "__day"], "left").select(
        *keys, F.col("__day").alias(probe_date), *[F.last(v, ignorenulls=True).over(upto).alias(v) for v in value_cols]
    )


def date_spine(start: Column, end: Column, name: str = "date", outer: bool = False) -> Column:
    """One value per calendar day from start to end inclusive; empty when end < start.

    With ``outer`` an empty range still gives one row, with a NULL day.
    """
    days = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 DAY"))).otherwise(
        F.array().cast("array<date>")
    )
    return (F.explode_outer(days) if outer else F.explode(days)).alias(name)
