"""Row numbers, trailing windows, running products and percentiles over a global order, without a one-partition window.

``row_number()`` over a window with no partition key (or a few hot keys) runs
in a single task. Here rows are first counted per (group, first order column),
a small table with one row per group and distinct date; cumulative offsets on
that table plus a row number inside each (group, date) bucket give the exact
global number. Trailing windows of w rows then run per block of row numbers,
with the last w - 1 rows of each block copied into the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    partition: Sequence[str] = (),
    start: int | Column = 0,
    name: str = "seq",
) -> DataFrame:
    """Add ``name``: 0-based position (plus ``start``) in ``order`` ascending, NULLs last, per partition.

    Rows equal in every order column are numbered in an arbitrary order.
    """
    partition = list(partition)
    order = list(order)
    bucket, rest = order[0], order[1:]
    counts = df.groupBy(*partition, bucket).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*partition).orderBy(F.col(bucket).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*partition, bucket, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    inner = Window.partitionBy(*partition, bucket).orderBy(*[F.col(c).asc_nulls_last() for c in rest] or [F.lit(1)])
    numbered = df.withColumn("__rn", F.row_number().over(inner) - 1)
    keys = partition + [bucket]
    cond = None
    for k in keys:
        c = numbered[k].eqNullSafe(offsets[k])
        cond = c if cond is None else cond & c
    joined = numbered.join(offsets, cond, "inner").select(
        *[numbered[c] for c in df.columns], numbered["__rn"], offsets["__off"]
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return joined.select(
        *df.columns, (F.col("__off") + F.col("__rn") + start_col).cast("long").alias(name)
    )


def trailing_mean_complete(
    df: DataFrame,
    seq_col: str,
    value_col: str,
    width: int,
    name: str,
    partition: Sequence[str] = (),
    block: int = 1 << 16,
) -> DataFrame:
    """Mean of ``value_col`` over this row and the ``width - 1`` before it in ``seq_col`` order.

    NULL unless all ``width`` rows exist and have a value. ``seq_col`` must be a
    dense 0-based row number per partition.
    """
    partition = list(partition)
    b = F.floor(F.col(seq_col) / block)
    own = df.withColumn("__blk", b).withColumn("__own", F.lit(True))
    spill = (
        df.where((F.col(seq_col) % block) >= block - (width - 1))
        .withColumn("__blk", b + 1)
        .withColumn("__own", F.lit(False))
    )
    rows = own.unionByName(spill)
    w = Window.partitionBy(*partition, "__blk").orderBy(seq_col).rowsBetween(-(width - 1), 0)
    n_rows = F.count(F.lit(1)).over(w)
    n_vals = F.count(F.col(value_col)).over(w)
    mean = F.when((n_rows == width) & (n_vals == width), F.avg(F.col(value_col)).over(w))
    return rows.withColumn(name, mean).where(F.col("__own")).drop("__blk", "__own")


def running_product(df: DataFrame, order_col: str, value_col: str, name: str, block: Column) -> DataFrame:
    """Add ``name``: the product of ``value_col`` from the first row to this one, in ``order_col`` order.

    ``block`` cuts the rows into blocks that follow each other in the same order. Products run inside each block, times
    the product of all earlier blocks, which comes from a small table with one row per block. Null values count as 1.
    """
    rows = df.withColumn("__block", block)
    totals = rows.groupBy("__block").agg(F.product(F.coalesce(value_col, F.lit(1.0))).alias("__total"))
    before = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("__block", F.coalesce(F.product("__total").over(before), F.lit(1.0)).alias("__carried"))
    inside = Window.partitionBy("__block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    product = F.product(F.coalesce(value_col, F.lit(1.0))).over(inside) * F.col("__carried")
    return rows.join(carried, "__block").select(*df.columns, product.alias(name))


def exact_percentile(df: DataFrame, value_col: str, share: float, gathered: int = 10_000) -> DataFrame:
    """One row with ``n``, ``least`` and ``percentile``: count, minimum and interpolated percentile of the non-null values.

    The percentile lies at position share * (n - 1) of the sorted values, as in NumPy. Approximate percentiles on both
    sides of it bracket that position. Values below the bracket are only counted, and those inside, about 1 in 500 of
    a table with more than ``gathered`` values, are sorted.
    """
    values = df.select(F.col(value_col).alias("value")).where(F.col(value_col).isNotNull())
    # The approximation is off by at most 1 in 10,000 positions; the bracket reaches 10 times as far.
    around = [max(share - 0.001, 0.0), min(share + 0.001, 1.0)]
    found = values.agg(
        F.count("value").alias("n"), F.min("value").alias("least"), F.max("value").alias("most"),
        F.percentile_approx("value", around, 10_000).alias("around"),
    ).first()
    n, (low, high) = found["n"], found["around"] if found["n"] > gathered else (found["least"], found["most"])
    inside = values.where(F.col("value").between(F.lit(low), F.lit(high))).groupBy("value").agg(F.count(F.lit(1)).alias("times"))
    below = values.where(F.col("value") < F.lit(low)).agg(F.count(F.lit(1)).alias("below"))
    upto = F.sum("times").over(Window.orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    position = share * max(n - 1, 0)
    at = lambda k: F.min(F.when(F.col("upto") + F.col("below") > k, F.col("value")))
    first, second, part = at(int(position)), at(min(int(position) + 1, n - 1)), position - int(position)
    ranked = inside.select("value", upto.alias("upto")).join(F.broadcast(below))
    return ranked.agg(F.lit(n).cast("long").alias("n"), F.lit(found["least"]).cast("double").alias("least"), (first + (second - first) * part).alias("percentile"))
