"""Shared plumbing of the streaming jobs: sources, job folders and result tables.

A stateful streaming aggregate runs in ``update`` mode: each micro-batch
emits the new values of the groups it touched.  :func:`result_writer` puts
them into the previous version of the table and publishes the whole table as
a new version, a folder of plain Parquet with one row per key.  A version
builds on the newest complete one before its batch, so a batch that Spark
replays after a failure writes the same version again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from memberlens.session import remove_folder, work_dir
from memberlens.sources.parquet import is_single_file

STATE = "state"
RESULT = "result"
COMPLETE = "complete"
# Versions that stay readable while a new one is written.
KEPT_VERSIONS = 2
# How long the file source remembers a seen file.  By default it forgets
# files a week older than the newest one and skips files that old when
# they arrive, which would drop late deliveries that keep their original
# modification time; remembering every file costs driver memory of about
# one entry per file ever seen.
KEEP_SEEN_FILES = "36500d"
SOURCE_FILES = "path string, length long, modificationTime timestamp, run int"


def stream_folder(spark: SparkSession, job: str, source_path: str, layout: str = "") -> str:
    """Folder of one streaming job over one source, under the shared work folder.

    The files of the source are recorded with their sizes and modification
    times.  A later call gets the same folder, so that the job resumes, only
    if all files recorded for it are still there unchanged; after a file was
    replaced or removed it gets a new one and the job starts afresh.  A
    changed ``layout`` (the schema of the job's state or output) starts
    afresh too.
    """
    digest = hashlib.sha1(f"{source_path}|{layout}".encode("utf-8")).hexdigest()[:12]
    folder = f"{work_dir(spark)}/streams/{job}/{digest}"
    columns = ["path", "length", "modificationTime"]
    reader = spark.read.format("binaryFile")
    if not _names_one_file(spark, source_path):
        reader = reader.option("pathGlobFilter", "*.parquet")
    files = reader.load(source_path).select(columns)
    recorded = read_or_empty(spark, f"{folder}/files", spark.createDataFrame([], SOURCE_FILES).schema)
    run = recorded.agg(F.max("run")).first()[0] or 0
    if not recorded.where(F.col("run") == run).join(files, columns, "left_anti").isEmpty():
        run += 1
    new = files.join(recorded.where(F.col("run") == run), columns, "left_anti")
    new.withColumn("run", F.lit(run)).write.mode("append").parquet(f"{folder}/files")
    return f"{folder}/run-{run}"


def _names_one_file(spark: SparkSession, path: str) -> bool:
    try:
        probe = spark.read.option("pathGlobFilter", "*.parquet").parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return False
        raise
    return is_single_file(probe, path)


def read_parquet_stream(spark: SparkSession, path: str, schema: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table as they arrive.

    ``path`` is a folder that receives new parts, or a single Parquet file
    (streamed as its folder filtered to that file name).  A declared schema
    is required, as for every file stream.  A file is new when its path has
    not been seen, whatever its modification time: a late delivery copied
    in with its original, older time still counts.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", KEEP_SEEN_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _names_one_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.option("pathGlobFilter", "*.parquet").parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet at ``path``, or an empty table of ``schema`` when nothing is written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def newest_version(spark: SparkSession, path: str, below: int | None = None) -> int | None:
    """Number of the newest complete version, or of the newest one below a batch."""
    try:
        files = spark.read.parquet(f"{path}/{COMPLETE}").inputFiles()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    versions = {int(m.group(1)) for f in files if (m := re.search(r"/version=(\d+)/", f))}
    return max((v for v in versions if below is None or v < below), default=None)


def read_result(spark: SparkSession, path: str, schema: StructType, below: int | None = None) -> DataFrame:
    """The newest complete version of a job's result, or of those below a number; empty before the first."""
    version = newest_version(spark, path, below)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{path}/{RESULT}/version={version}")


def publish_version(result: DataFrame, path: str, version: int) -> None:
    """Write a whole result as a version of its table and mark it complete."""
    result.write.mode("overwrite").parquet(f"{path}/{RESULT}/version={version}")
    result.sparkSession.range(1).write.mode("overwrite").parquet(f"{path}/{COMPLETE}/version={version}")


def whole_result_writer(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function for a query whose batches hold the whole result.

    Versions written by this run are removed once ``KEPT_VERSIONS`` newer ones exist.
    """
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        publish_version(batch, path, batch_id)
        if batch_id not in written:
            written.append(batch_id)
        while len(written) > KEPT_VERSIONS:
            old = written.pop(0)
            for part in (COMPLETE, RESULT):
                remove_folder(batch.sparkSession, f"{path}/{part}/version={old}")

    return write


def result_writer(path: str, keys: Sequence[str],
                  publish: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that publishes the current table after each batch.

    The table has one row per ``keys``, nulls included.  With ``publish`` it is
    kept as the job's state and the result is derived from it.  Every batch
    writes the whole table, so the trigger interval sets the cost.  Versions
    written by this run are removed once ``KEPT_VERSIONS`` newer ones exist.
    """
    written: list[int] = []
    table = STATE if publish else RESULT

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        current, base = batch, newest_version(spark, path, below=batch_id)
        if base is not None:
            touched = batch.select(*[F.col(k).alias(f"_{k}") for k in keys])
            same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
            before = spark.read.parquet(f"{path}/{table}/version={base}")
            current = before.join(touched, same, "left_anti").unionByName(batch)
        current.write.mode("overwrite").parquet(f"{path}/{table}/version={batch_id}")
        batch.unpersist()
        if publish:
            state = spark.read.parquet(f"{path}/{table}/version={batch_id}")
            publish(state).write.mode("overwrite").parquet(f"{path}/{RESULT}/version={batch_id}")
        spark.range(1).write.mode("overwrite").parquet(f"{path}/{COMPLETE}/version={batch_id}")
        if batch_id not in written:
            written.append(batch_id)
        while len(written) > KEPT_VERSIONS:
            old = written.pop(0)
            for part in (COMPLETE, RESULT, STATE) if publish else (COMPLETE, RESULT):
                remove_folder(spark, f"{path}/{part}/version={old}")

    return write


def run_to_end(query: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Wait until all queries have stopped; if one fails, stop the others and raise its error."""
    queries = list(query) if isinstance(query, Sequence) else [query]
    running = list(queries)
    try:
        while running:
            running = [each for each in running if not each.awaitTermination(1)]
    except Exception:
        for each in queries:
            each.stop()
        raise
