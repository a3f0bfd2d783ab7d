"""Intermediate tables that many jobs share, stored once per session and state of their inputs.

The valuation, the mart, the merged quotes and the consolidated prices feed
dozens of reports. Each is written on first use as a Parquet table under the
session's shared folder, and read back. Later plans start from the stored rows,
prune columns, push filters into the scan and know the table's size; a lost
executor does not force a recompute from the raw tables.

Entries are keyed by input folder and parameters, and by the input files with
their sizes and modification times. After new files arrive in a folder, the
next job over it therefore builds its tables anew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dealscope.session import new_store_dir
from dealscope.sources.tables import SCHEMAS, table_path

#: By application and key: the state of the inputs, and what was built from them.
_BUILT: dict[tuple, tuple[int, object]] = {}


def inputs_state(spark: SparkSession, base_dir: str) -> int:
    """A number that changes with the path, size or modification time of any input file of a folder."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for name in SCHEMAS:
        path = jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            continue
        files = fs.listFiles(path, True)
        while files.hasNext():
            f = files.next()
            found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hash(tuple(sorted(found)))


def remember(spark: SparkSession, key: tuple, build: Callable[[], object]) -> object:
    """The result of ``build()`` for this session, key and state of the inputs, built on first use.

    ``key`` is a name, the input folder and any parameters. For results that bundle stored
    frames with small driver-side values, such as a fitted model's coefficients.
    """
    name = (spark.sparkContext.applicationId, *key)
    state = inputs_state(spark, key[1])
    if name not in _BUILT or _BUILT[name][0] != state:
        _BUILT[name] = state, build()
    return _BUILT[name][1]


def reuse(spark: SparkSession, key: tuple, build: Callable[[], DataFrame]) -> DataFrame:
    """The stored result of ``build()`` for this session, key and state of the inputs."""

    def store() -> DataFrame:
        df, path = build(), new_store_dir(spark, key[0])
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return remember(spark, key, store)


def forget() -> None:
    """Drop every entry, so the next use rebuilds from the input tables."""
    _BUILT.clear()
