"""Stream sources and sinks shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockweave.session import new_output_dir
from stockweave.sources.tables import SCHEMAS


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the file system that holds it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the landed files of one table in ``base`` (``<name>.parquet``,
    a folder of part files that new files land in, or a single file), with the table's
    declared schema."""
    path = f"{base.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, path):
        return reader.parquet(path)
    # A single landed file: stream its folder, admitting only that file's name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def stream_dirs(spark: SparkSession, name: str, checkpoint: str | None, output: str | None):
    """Checkpoint and output folders; new ones under the checkpoint root unless given.

    Pass the same folders again to resume a stopped stream where it left off."""
    root = None
    if checkpoint is None or output is None:
        root = new_output_dir(spark, f"streams/{name}")
    return checkpoint or f"{root}/checkpoint", output or f"{root}/output"


def run_available(query) -> None:
    """Wait for an ``availableNow`` query to drain its input, surfacing any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def path_exists(spark, path: str) -> bool:
    """Whether a file or folder exists; a store that can't be reached raises."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)
