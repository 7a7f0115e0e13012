"""Session settings and the shared working folder.

On a cluster the session is created by the platform; these helpers only read
what it provides.  ``local_session`` builds a local session for tests and for
timing runs, and is the one place that sets a checkpoint folder of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
import os
import tempfile
from threading import Lock
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for these jobs at any scale: adaptive execution re-plans
# joins (broadcast when a side is measured small, skew splitting otherwise) and
# sizes shuffle partitions from real byte counts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

WORK_DIR_CONF = "spark.cuvee.workDir"

# With this setting Spark removes the shuffle files of a statement when the statement ends.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Stages being written in each session, and the session's own value of that setting.
_writes: dict[SparkSession, tuple[int, str | None]] = {}
_writes_lock = Lock()


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "cuvee") -> SparkSession:
    """A local session for tests and timing runs, UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="cuvee-wh-"))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a local one only when none is set.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting is
    always used as given.  Only a local session without one (a test or a laptop)
    gets a fresh local folder; a cluster without one is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cuvee-ckpt-"))
    else:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return sc.getCheckpointDir()


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its filesystem, as Spark itself would resolve it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return filesystem.makeQualified(place).toString()


def work_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Shared folder where a job writes its outputs for one input folder.

    ``spark.cuvee.workDir`` wins when set; otherwise the folder sits in the
    shared folder named by ``spark.checkpoint.dir`` (not in the per-application
    checkpoint subfolder), so a rerun in a new session replaces earlier outputs.  The input folder
    is hashed into the name so runs over different inputs never collide.
    """
    root = spark.conf.get(WORK_DIR_CONF, None)
    if not root:
        shared = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
        root = shared.rstrip("/") + "/cuvee-work"
    tag = hashlib.sha1(qualified(spark, data_dir).encode()).hexdigest()[:10]
    name = os.path.basename(os.path.normpath(data_dir)) or "data"
    return f"{root.rstrip('/')}/{name}-{tag}/{job}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a stage that several later actions read.

    Uses a reliable checkpoint in the session's checkpoint folder, so a lost
    executor never forces the stage to be recomputed from the raw exports, and
    every later action sees the same rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of statements begun in this block; the session's setting is put back after the last."""
    with _writes_lock:
        count, before = _writes.get(spark) or (0, spark.conf.get(SHUFFLE_CLEANUP_CONF, None))
        _writes[spark] = count + 1, before
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _writes_lock:
            count, before = _writes.pop(spark)
            if count > 1:
                _writes[spark] = count - 1, before
            elif before is None:
                spark.conf.unset(SHUFFLE_CLEANUP_CONF)
            else:
                spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def _write_stage(df: DataFrame, name: str) -> str:
    """Write a stage to a new folder and return it; what Spark shuffled for it is not kept on disk."""
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/stages/{name}-{uuid.uuid4().hex}"
    with _shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return path


def stage_table(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write a stage as Parquet under the checkpoint folder and read it back.

    Like a checkpoint it cuts the lineage and survives lost executors, but
    the stage is columnar: later readers prune columns (a check reading two
    columns of the wide web table reads two columns) and push filters down.
    """
    return df.sparkSession.read.parquet(_write_stage(df, name))


def run_together(actions: Sequence[Callable[[], object]]) -> list:
    """Run independent Spark actions at once and return their results in order.

    Spark schedules jobs submitted from several threads side by side, so
    small jobs that each use a few tasks (writes of month-sized outputs, say)
    do not leave the executors idle while they wait for one another.  Every
    action must write its own output.  The first error is raised once all
    have finished.
    """
    if not actions:
        return []
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]
    return [f.result() for f in futures]


class StageArea:
    """Stages written by one run, removable by that run once no longer read.

    ``stage`` works like ``stage_table`` and remembers the folder it made;
    ``release`` deletes only those folders, for stages that no returned
    DataFrame still reads.  Nothing else is ever deleted.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._paths: dict[str, str] = {}

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        self._paths[name] = _write_stage(df, name)
        return self.spark.read.parquet(self._paths[name])

    def release(self, *names: str) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            path = self._paths.pop(name, None)
            if path is None:
                continue
            hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(conf).delete(hadoop_path, True)

    def release_all(self) -> None:
        self.release(*list(self._paths))
