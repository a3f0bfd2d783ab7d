"""Stored tables on plain Parquet: overwrite, keyed insert-if-absent, and per-deal CSV.

There is no multi-table transaction. A batch that is compared with a table is
checkpointed before it is appended to that table, so the comparison never
reads the rows it is writing, and a re-run after a crash finds the rows that
did land and adds only the rest.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def null_safe_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition on keys where NULL matches NULL."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at path with df and return the stored rows."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def first_per_key(batch: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key (NULL keys equal): the first in the given order."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return batch.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def rows_absent_from(batch: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key, NULL matching NULL, is not in target."""
    t = target.select(*keys).distinct()
    return batch.join(t, null_safe_key(batch, t, keys), "left_anti")


def insert_if_absent(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    keys: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """Append batch rows whose key the table at path lacks; the first write wins.

    Within the batch, the first row per key in ``order`` is kept. Stored rows
    never change, and running again with the same batch appends nothing.
    Creates the table if it does not exist. Returns the appended rows.
    """
    candidates = first_per_key(batch, keys, order)
    if table_exists(spark, path):
        candidates = rows_absent_from(candidates, spark.read.parquet(path), keys)
    new_rows = candidates.checkpoint(eager=True)
    new_rows.write.mode("append").parquet(path)
    return new_rows


def seed_table(spark: SparkSession, source: DataFrame, path: str) -> DataFrame:
    """Create a stored table from source if it does not exist yet; return the stored rows."""
    if not table_exists(spark, path):
        source.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_csv_files(rows: DataFrame, out_dir: str, folder_col: str, file_col: str, order_col: str) -> None:
    """Write rows to ``<folder>/<file>.csv`` under ``out_dir``, as two columns name them; replaces what is there.

    Rows are dealt out by file, so that one task writes all of a file in order, under its final name. Spark's own writer
    would make a folder per file and commit them one by one on the driver. A file is moved to its place once it is
    whole, so a task that stops or runs twice leaves no part of one. Names hold letters, digits, ``.``, ``_`` and ``-``.
    Tasks reach the folder through Arrow's file systems: mounted disks, HDFS, S3 and others.
    """
    spark = rows.sparkSession
    new_path, conf = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, spark.sparkContext._jsc.hadoopConfiguration()
    fs = new_path(out_dir).getFileSystem(conf)
    # A table without rows, written first, replaces what an earlier run left.
    nothing = spark.createDataFrame([], f"{folder_col} string, value string")
    nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(folder_col).text(out_dir)
    root = re.sub("^file:/+", "file:///", fs.makeQualified(new_path(out_dir)).toString()).replace("s3a://", "s3://", 1)
    unfinished = f"_unfinished-{uuid.uuid4().hex[:12]}"
    columns = [c for c in rows.columns if c not in (folder_col, file_col)]
    header = ",".join(columns) + "\n"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, at = FileSystem.from_uri(root)
        lines = (line for batch in batches for line in zip(*(column.to_pylist() for column in batch.columns)))
        written, folders = 0, set()
        for (folder, name), of_file in groupby(lines, key=itemgetter(0, 1)):
            for needed in {folder, unfinished} - folders:
                files.create_dir(f"{at}/{needed}")
                folders.add(needed)
            part = f"{at}/{unfinished}/{uuid.uuid4().hex}"
            with files.open_output_stream(part) as out:
                out.write((header + "".join(line for _, _, line in of_file)).encode())
            files.move(part, f"{at}/{folder}/{name}.csv")
            written += 1
        yield pa.RecordBatch.from_pydict({"files": [written]})

    line = F.concat(F.to_csv(F.struct(*columns)), F.lit("\n")).alias("line")
    dealt = rows.repartition(folder_col, file_col).sortWithinPartitions(folder_col, file_col, order_col)
    dealt.select(folder_col, file_col, line).mapInArrow(write, "files long").agg(F.sum("files")).collect()
    fs.delete(new_path(f"{out_dir}/{unfinished}"), True)


def join_path(*parts: str) -> str:
    return os.path.join(*parts)
