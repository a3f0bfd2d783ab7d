"""Shared building blocks: stored intermediate tables, and order over a whole table without one big task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.session import new_store_dir


def stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the cluster's shared checkpoint folder and read it back.

    Cuts the lineage, fixes values that depend on task order, and survives the loss of executors.
    """
    path = new_store_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ranked(spark: SparkSession, values: DataFrame, column: str) -> DataFrame:
    """Add ``rank`` (0-based, ascending, null last) and ``following`` (the next value) to distinct values.

    The values are dealt out by range, and numbered inside each range. Only one row per range, holding
    its row count and first value, is ordered in one place.
    """
    order = F.col(column).asc_nulls_last()
    dealt = values.select(column).repartitionByRange(order).withColumn("part", F.spark_partition_id())
    dealt = stored(spark, dealt, "ranges")
    parts = dealt.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("first"))
    by_part = Window.orderBy("part")
    parts = parts.select(
        "part",
        F.coalesce(F.sum("n").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lead("first").over(by_part).alias("next_first"),
    )
    inside = Window.partitionBy("part").orderBy(order)
    return (
        dealt.select("part", column, F.row_number().over(inside).alias("rn"), F.lead(column).over(inside).alias("next"))
        .join(parts, "part")
        .select(
            column,
            (F.col("before") + F.col("rn") - 1).alias("rank"),
            F.coalesce("next", "next_first").alias("following"),
        )
    )


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
