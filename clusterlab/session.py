"""Session helpers: building a session, the shared checkpoint folder and output folders.

Iterative operators (connected components, Ward rounds, k-means updates) cut their lineage with
``DataFrame.checkpoint()``; the folder comes from the session's ``spark.checkpoint.dir`` setting,
which a cluster points at shared storage. Only a local session without that setting gets a fresh
scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.clusterlab.outputDir"


def build_session(master: str = "local[8]", app: str = "clusterlab", **conf: str) -> SparkSession:
    """A session with the settings the library is tuned for (AQE on, UTC, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.constraintPropagation.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session; a local session without one gets a scratch folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative operators need a shared checkpoint folder"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clusterlab-ckpt-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables: ``spark.clusterlab.outputDir``, else under the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{shared.rstrip('/')}/clusterlab-output"


def stored_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Where a job keeps a table that it derives from ``base_dir``: the same folder on every run."""
    source = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{output_root(spark)}/{source}/{name}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the output root for one written table."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def measure_before_broadcast(spark: SparkSession) -> None:
    """Let Spark broadcast a side of a join only once it has measured that side.

    Tables of labels repeat so much that their files are hundreds of times smaller than their rows in memory. A join planned
    by file sizes would gather such a table on the driver. Explicit broadcast hints still hold.
    """
    most = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    if most != "-1":
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", most)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the checkpoint folder so later rounds start from stored data.

    The stored relation keeps the partitioning of ``df``, so a following aggregate or join on
    the same keys needs no new exchange. Checkpointed relations also keep the constraints of the
    plan they came from; a union of such relations can fail to rewrite those constraints, so
    constraint propagation (an optional optimisation) is turned off for sessions that cut lineage.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    return df.checkpoint(eager=True)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows by ``keys`` over all shuffle partitions.

    Spark joins partitions of few bytes into one task. Before kernels that compute long on few rows, that would leave a
    cluster idle, so the number of partitions is given here and stays.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per Spark context).

    Python kernels (``applyInPandas``) refer to helpers of this package, so the package is zipped
    on the driver and handed to ``addPyFile``, which distributes it to every executor.
    """
    sc = spark.sparkContext
    if getattr(sc, "_clusterlab_shipped", False):
        return
    import os
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="clusterlab-pkg-"), "clusterlab.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    sc._clusterlab_shipped = True


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (as opposed to a single file)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
