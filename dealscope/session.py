"""Session helpers: where jobs keep their stored tables and checkpoints."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session: the checkpoint directory set on the SparkContext,
    else the ``spark.checkpoint.dir`` setting, else a folder in the warehouse. Jobs keep stored tables under it
    so that every executor can reach them.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return root
    # The warehouse is shared by all executors as well.
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_store_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run's stored tables."""
    return os.path.join(checkpoint_root(spark), "dealscope", f"{label}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def write_shared_file(spark: SparkSession, path: str, data: bytes) -> None:
    """Write bytes to a file on the cluster's file system (any Hadoop scheme: file, hdfs, s3a...)."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(target, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Pandas UDFs run in executor-side Python processes. The package is zipped in
    memory, written to the shared checkpoint folder through the Hadoop file
    system, and added with ``addPyFile``, so no machine-local folder is involved.
    """
    import io
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.join("dealscope", os.path.relpath(full, pkg_dir)))
    out = checkpoint_root(spark).rstrip("/") + f"/dealscope-{uuid.uuid4().hex[:12]}.zip"
    write_shared_file(spark, out, buf.getvalue())
    spark.sparkContext.addPyFile(out)
    _SHIPPED.add(app)
