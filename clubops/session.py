"""Where jobs put intermediate and output files.

Jobs that cut lineage or publish snapshots need a folder every executor can reach. On a cluster
that is the shared folder named by `spark.checkpoint.dir`; only a local session without that
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The folder of each stage that this process wrote.
_stages: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set a fresh local one only for a local session."""
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="clubops-checkpoints-")
    spark.conf.set(_CHECKPOINT_KEY, local)
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A path that does not exist yet, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside remove their shuffle files as soon as they end."""
    before = spark.conf.get(_SHUFFLE_CLEANUP_KEY, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, before)


def cut_lineage(df: DataFrame, label: str = "stage", replaces: Iterable[DataFrame] = ()) -> DataFrame:
    """Write `df` as a Parquet table in the shared checkpoint folder and continue from the files.

    The plan runs once (a reliable `checkpoint()` would run it a second time to save it), and a
    lost executor re-reads the files instead of replaying the history that produced them. The
    shuffle files of the plan go once the table is written, and so do the stages it `replaces`:
    earlier results of this function that nothing reads any more.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    with _shuffle_cleanup(spark):
        df.write.parquet(path)
    stage = spark.read.schema(df.schema).parquet(path)
    _stages[stage] = path
    drop_stages(*replaces)
    return stage


def drop_stages(*stages: DataFrame) -> None:
    """Delete the files of stages that `cut_lineage` returned; other tables are left alone."""
    for stage in stages:
        if path := _stages.pop(stage, None):
            context = stage.sparkSession.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def cluster_settings(shuffle_partitions: int = 4000) -> dict[str, str]:
    """Session settings these jobs are designed around on a large cluster.

    Adaptive execution re-plans joins at runtime (a side that turns out small is broadcast, a hot
    key such as the walk-in member or the best-selling product is split by the skew-join rule)
    and coalesces small shuffle partitions. Streaming state lives in RocksDB so that de-duplication
    state can outgrow executor memory.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
