"""Session helpers: a configured SparkSession and the shared working folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Work folder chosen for sessions that do not name one in spark.checkpoint.dir.
_LOCAL_WORK_DIRS: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "ordercraft",
                  checkpoint_dir: str | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a SparkSession with settings suited to these jobs.

    Adaptive execution re-plans joins and coalesces partitions at run time and
    splits skewed join partitions; the UI stays off for batch runs.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder where jobs keep tables, checkpoints and stream progress.

    A cluster names it in ``spark.checkpoint.dir``; it is read from the session.
    Only when the setting is absent (a local run or a test) is a folder made here,
    and it is then also set as the session's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    app_id = spark.sparkContext.applicationId
    if app_id not in _LOCAL_WORK_DIRS:
        folder = tempfile.mkdtemp(prefix="ordercraft-")
        spark.sparkContext.setCheckpointDir(folder + "/rdd-checkpoints")
        _LOCAL_WORK_DIRS[app_id] = folder
    return _LOCAL_WORK_DIRS[app_id]


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Folder for one job over one input folder, stable across reruns of one library version.

    The version is part of the key, so stream checkpoints and finished batch
    outputs of an older version are never resumed by a newer one.
    """
    from ordercraft import __version__
    tag = hashlib.sha1(f"{__version__}:{source.rstrip('/')}".encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/{job}/{tag}"
