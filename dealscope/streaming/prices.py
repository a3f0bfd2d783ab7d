"""Streaming consolidation of vendor price rows into one filled daily series per ticker.

Consolidating a (code, day) keeps, for each close, the value of the latest
fetched request that has one (ties: larger fetch id). The consolidated table is
brought up to date with every batch. It is stored in parts, one for each month
and group of tickers, and a batch rewrites only the parts that its rows fall
into, so a late request for an earlier window updates just those months.

Rewritten parts go to a new folder. The batch then stores a list that names the
folder of every part, in one file, and readers follow the newest list. A stop at
any point leaves the table as the batch before left it, and a replayed batch
starts from there, so nothing is lost or counted twice. Folders that the newest
list doesn't name are out of date and can be deleted while no reader uses them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealscope.plans.prices import PRICE_COLUMNS, clean_fetches, history_from_daily, request_rank

HISTORY_COLUMNS = ["code", "trade_date", *PRICE_COLUMNS, "observed"]
PART = ["month", "ticker_group"]
PARTS = "month string, ticker_group int, folder string"
STORED = ", ".join(
    ["code string, trade_date date", *(f"{c} double, {c}_rank decimal(38,0)" for c in PRICE_COLUMNS), "observed boolean"]
)


def _latest(rows: DataFrame) -> DataFrame:
    """One row per part, code and day: each close with the highest rank, that rank, and whether it was observed.

    Rows are dealt out by part before they are grouped, so they are shuffled once and lie as they will be written.
    """
    ranks = {c: F.when(F.col(c).isNotNull(), F.col(f"{c}_rank")) for c in PRICE_COLUMNS}
    return rows.repartition(*PART).groupBy(*PART, "code", "trade_date").agg(
        *[F.max_by(c, rank).alias(c) for c, rank in ranks.items()],
        *[F.max(rank).alias(f"{c}_rank") for c, rank in ranks.items()],
        F.max("observed").alias("observed"),
    )


def _with_part(rows: DataFrame, ticker_groups: int) -> DataFrame:
    month = F.coalesce(F.date_format("trade_date", "yyyy-MM"), F.lit("none"))
    return rows.withColumns({"month": month, "ticker_group": F.pmod(F.hash("code"), F.lit(ticker_groups))})


def _parts(spark: SparkSession, table: str, before: int | None = None) -> dict[tuple[str, int], str]:
    """Folder of each part as the last batch stored it, or the last one before batch ``before``.

    There is an entry per month and ticker group, however many rows these hold.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/parts/batch=*/part-*")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    batches = [int(f.getPath().getParent().getName().partition("=")[2]) for f in files]
    batches = [b for b in batches if before is None or b < before]
    if not batches:
        return {}
    listed = spark.read.schema(PARTS).parquet(f"{table}/parts/batch={max(batches)}").collect()
    return {(row.month, row.ticker_group): row.folder for row in listed}


def _read_parts(spark: SparkSession, table: str, parts: dict[tuple[str, int], str]) -> DataFrame:
    paths = [f"{table}/{folder}/month={month}/ticker_group={group}" for (month, group), folder in parts.items()]
    return spark.read.schema(STORED).parquet(*paths) if paths else spark.createDataFrame([], STORED)


def update_price_table(fetches: DataFrame, batch_id: int, table: str, ticker_groups: int = 1) -> None:
    """Merge one batch of fetched rows into the consolidated table.

    A part holds a month of days of each of its tickers. Raise ``ticker_groups`` with the number of tickers, so that
    a part stays a file of moderate size; it must stay the same for a table.
    """
    spark = fetches.sparkSession
    rows = clean_fetches(fetches).withColumns(
        {f"{c}_rank": request_rank() for c in PRICE_COLUMNS} | {"observed": F.col("close_bwd").isNotNull()}
    )
    parts = _parts(spark, table, before=batch_id)
    touched = {tuple(row) for row in _with_part(rows, ticker_groups).select(PART).distinct().collect()}
    if touched:
        stored = _read_parts(spark, table, {part: folder for part, folder in parts.items() if part in touched})
        merged = _latest(_with_part(rows.select(stored.columns).unionByName(stored), ticker_groups))
        folder = f"days-{batch_id}-{uuid.uuid4().hex[:12]}"
        merged.write.partitionBy(*PART).parquet(f"{table}/{folder}")
        parts |= dict.fromkeys(touched, folder)
    listed = spark.createDataFrame([(*part, folder) for part, folder in parts.items()], PARTS)
    listed.coalesce(1).write.mode("overwrite").parquet(f"{table}/parts/batch={batch_id}")


def start_price_consolidation(
    fetches: DataFrame, table: str, checkpoint_location: str, available_now: bool = True, ticker_groups: int = 1
) -> StreamingQuery:
    """Start consolidating a streaming DataFrame of fetched price rows; table and checkpoint belong together."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        update_price_table(batch, batch_id, table, ticker_groups)

    writer = fetches.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def consolidated_prices(spark: SparkSession, table: str) -> DataFrame:
    """The consolidated table after the last batch: one row per code and day that any request returned."""
    return _read_parts(spark, table, _parts(spark, table)).select(*HISTORY_COLUMNS)


def streamed_price_history(spark: SparkSession, table: str) -> DataFrame:
    """The filled series after the last batch: one row per code and calendar day from its first to last trade."""
    return history_from_daily(consolidated_prices(spark, table)).select(*HISTORY_COLUMNS)
