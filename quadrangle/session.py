"""Session settings and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall-clock dates and adaptive execution,
# which coalesces small shuffle partitions and splits skewed join partitions.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # tables stored by student are joined on student and course without a shuffle
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # partitioned writes (accepted and rejected rows) keep both files open instead of sorting
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "quadrangle", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the library expects."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "8g"))
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Return the session's checkpoint folder, setting ``fallback`` only when none is set.

    On a cluster ``spark.checkpoint.dir`` names a shared folder; it is read, never
    replaced. Tests and local runs pass a scratch folder as the fallback.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        current = fallback
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    Also points the context's checkpoint directory at it, so ``checkpoint()``
    writes there. Raises when the session names no such folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


# Folders that work_dir has named in this process: the only ones that discard removes.
_named: set[str] = set()


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path, unique to this call, under the shared checkpoint folder.

    Jobs that write tables, quarantines, stream checkpoints or lineage cuts put
    them here, so every executor sees the same files.
    """
    path = f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    _named.add(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder of ``work_dir`` that nothing reads any more, on whatever store it is."""
    if path not in _named:
        raise ValueError(f"{path} is not a working folder of this run")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
    _named.remove(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of the executors that computed it,
    and a plan that reads it is never recomputed differently.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under a fresh folder of the shared folder and read it back.

    A columnar lineage cut: cheaper to write and scan than a row checkpoint,
    and the plan reading it never recomputes (or re-randomizes) what it holds.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
