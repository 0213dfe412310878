"""Session and working-folder helpers.

Every job that writes intermediate tables, sinks or streaming checkpoints puts
them under the shared folder named by ``spark.checkpoint.dir``. On a cluster the
setting must point at shared storage; only a local session without the setting
gets a fresh private folder, so that tests and laptops work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "civicflow",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``. A local session without it gets a new
    private folder, which is then set on the session; any other session must
    name a shared folder, since executors on other machines cannot see a local
    temporary one.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a folder on shared storage")
    root = tempfile.mkdtemp(prefix="civicflow-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def cut_lineage(spark: SparkSession, df, job: str):
    """Materialise ``df`` as Parquet in the shared folder and read it back.

    Used between expensive stages so that a lost executor re-reads the written
    table instead of recomputing the whole upstream plan.
    """
    path = new_work_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)


_SHIPPED_CONF = "spark.civicflow.shippedTo"


def ship_package(spark: SparkSession) -> None:
    """Make ``civicflow`` importable in Python workers.

    Operators that run Python in tasks refer to functions of this package, so
    the workers must be able to import it even when it is not installed on the
    executors. The package is zipped in memory once per application, written
    under the shared checkpoint folder and added with ``addPyFile``, which
    Spark distributes to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if spark.conf.get(_SHIPPED_CONF, None) == app:
        return
    import io
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("civicflow", os.path.relpath(full, package_dir)))
    archive = f"{new_work_dir(spark, 'package')}/civicflow.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(archive)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, app)
