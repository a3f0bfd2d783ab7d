"""Streaming ingest of index-history pages into the stored quote table.

Each micro-batch of raw pages is parsed on the executors and merged into the
stored keyed table with insert-if-absent: stored rows never change, and a key
the table lacks takes the batch row of the earliest fetch (ties: smaller page
id, then the row's position on the page). Pages arrive in fetch order, so the
first value stored for a key is the earliest fetched one, exactly as in the
batch ingest.

Replaying a micro-batch after a failure appends nothing twice: the batch is
compared with the stored table before it is appended, and the stream's
checkpoint records which batches are done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealscope.plans.market import QUOTE_COLUMNS, QUOTE_KEY, parsed_quote_rows, stored_quotes
from dealscope.sources import store

PAGE_ORDER = ["fetched_at", "page_id", "row_pos"]


def merge_page_batch(spark: SparkSession, pages: DataFrame, table_path: str) -> DataFrame:
    """Parse one batch of pages and append the keys the stored table lacks; returns them."""
    rows = parsed_quote_rows(pages).select("fetched_at", "page_id", "row_pos", *QUOTE_COLUMNS)
    return store.insert_if_absent(spark, rows, table_path, QUOTE_KEY, [F.col(c) for c in PAGE_ORDER])


def start_quote_ingest(
    spark: SparkSession,
    pages: DataFrame,
    stored: DataFrame,
    table_path: str,
    checkpoint_location: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest of a streaming DataFrame of raw pages into the table at ``table_path``.

    The table is created from ``stored`` (copies of a key collapsed) when it
    does not exist yet. With ``available_now`` the query processes what has
    arrived and stops; otherwise it keeps running.
    """
    store.seed_table(spark, stored_quotes(stored), table_path)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        merge_page_batch(batch.sparkSession, batch, table_path)

    writer = pages.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stored_quote_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored quote table's rows."""
    return spark.read.parquet(table_path).select(*QUOTE_COLUMNS)
