"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.tables import stored


# The least neighbours are stored before the links are joined with them. An aggregate on the same shuffle as the join
# would keep Spark from splitting the links of a node that has very many.


def _towards_least(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the least node among it and its neighbours."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
    least = stored(spark, least, "least-neighbours")
    return both.join(least, F.col("a") == F.col("node")).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _smaller_together(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of these."""
    least = stored(spark, links.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
    among = links.join(least.withColumnRenamed("a", "node"), F.col("a") == F.col("node")).where("b > least")
    return among.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach: ``id`` and ``component``.

    ``links`` has two long columns, the nodes of a link in any order; links of a node to itself and nulls are
    ignored. Nodes without links don't appear. Each round moves links closer to the least nodes (large-star and
    small-star steps) and stores them; a group of any size is finished after a few rounds. Links stay distributed.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    links = stored(spark, links, "links")
    summary = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = summary(links)
    while before[0]:
        links = stored(spark, _towards_least(spark, links).distinct(), "links")
        links = stored(spark, _smaller_together(spark, links).distinct(), "links")
        now = summary(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", F.col("b").alias("component")).distinct()
    )
