"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: adaptive execution re-plans joins,
# splits skewed partitions and coalesces small shuffle partitions at
# runtime (aiming at the advisory size), and a UTC session keeps timestamp
# arithmetic free of daylight-saving shifts.  Streaming state (per-customer
# aggregates, every distinct member row seen) is kept in RocksDB on local
# disk with changelog checkpoints instead of on the JVM heap.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "memberlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session configured for the jobs in this package.

    ``master`` is left to ``spark-submit`` when not given, so the same call
    works on a cluster and, with ``master="local[8]"``, on one machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``: a folder every executor
    can reach, so written intermediates survive the loss of an executor.
    When nothing is configured and the session runs in local mode (one
    machine, so every executor sees the same disk), a fresh folder under
    the system temporary directory is created and registered for the rest
    of the session.  On a cluster an unset folder is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an HDFS or object-store path) before running jobs "
                "that keep state or write intermediate tables"
            )
        path = tempfile.mkdtemp(prefix="memberlens-work-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under :func:`work_dir` for one intermediate table."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as it knows it."""
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(context._jsc.hadoopConfiguration()), target


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has written."""
    files, target = _file_system(spark, path)
    files.delete(target, True)


_recorders: list[list[str]] = []


@contextmanager
def written_tables() -> Iterator[list[str]]:
    """Collect the folders that :func:`materialise` writes inside the block.

    A job that knows when its intermediates are no longer needed can then
    pass them to :func:`remove_folder` before the application ends.
    """
    paths: list[str] = []
    _recorders.append(paths)
    try:
        yield paths
    finally:
        _recorders.remove(paths)


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later queries on the result read the written Parquet instead of
    recomputing ``df``; the lineage is cut, so a lost executor costs a
    re-read of the files rather than a re-run of the whole plan.  The files
    are removed when the application ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    files, target = _file_system(spark, path)
    files.deleteOnExit(target)
    for paths in _recorders:
        paths.append(path)
    return spark.read.parquet(path)
