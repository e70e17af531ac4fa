"""Session settings and shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Render and bucket timestamps in UTC, as every job here defines its times."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def build_session(
    master: str = "local[*]", partitions: int | None = None, app: str = "eventlens", checkpoint_dir: str | None = None
) -> SparkSession:
    """A session configured for these jobs: UTC, AQE with skew handling, RocksDB state, no web UI.

    ``partitions`` sets the number of shuffle partitions; without it, Spark's own setting holds."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, staged tables and sink folders go below it, so every executor
    sees them and they survive the loss of any one machine. When the setting is
    missing on a local-mode session (tests, a laptop) a fresh temporary folder
    becomes the context's checkpoint folder; on a cluster a missing setting is an
    error, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventlens-"))
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def _files(spark: SparkSession, path: str):
    """A Hadoop path and its file system, which need not be local."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file; a missing path fails."""
    at, files = _files(spark, path)
    return files.getFileStatus(at).isFile()


def has_parts(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds any written part, directly or in partition folders.
    Only its absence means "no table yet": a table that is there but damaged must fail."""
    for pattern in (f"{path}/part-*", f"{path}/*=*/part-*", f"{path}/*=*/*=*/part-*"):
        at, files = _files(spark, pattern)
        if len(files.globStatus(at) or ()):
            return True
    return False


def move_dir(spark: SparkSession, path: str, to: str) -> None:
    """Move a written folder to a new path on the same file system, whose parent may be missing."""
    at, files = _files(spark, path)
    target, _ = _files(spark, to)
    files.mkdirs(target.getParent())
    if not files.rename(at, target):
        raise OSError(f"cannot move {path} to {to}")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below :func:`shared_dir` for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
