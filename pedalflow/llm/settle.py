"""Cutting long plans: a frame written once to the cluster's shared folder."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: Folders of the frames that :func:`stored` wrote in this run and that are still in use.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``; a fresh local one only where none is set."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        named = context.getConf().get("spark.checkpoint.dir", None)
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="pedalflow-"))
    return context.getCheckpointDir()


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared folder, so a lost executor costs no recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    free_finished_steps(df.sparkSession)
    return df.checkpoint(eager=True)


def free_finished_steps(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of earlier steps, which it does only after its driver collected garbage.

    A driver with memory to spare may not do so for many steps, and the executors' disks fill up meanwhile.
    """
    spark.sparkContext._jvm.System.gc()


def stored(df: DataFrame) -> DataFrame:
    """Like :func:`settled`, for wide or long frames: kept as compressed Parquet, of which later steps read only what they use."""
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/stored-{uuid4().hex}"
    df.write.parquet(path)
    frame = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[frame] = path
    return frame


def discard(*frames: DataFrame) -> None:
    """Delete the files of frames that :func:`stored` returned, once no later step reads them; others are left alone."""
    for frame in frames:
        if path := _folders.pop(frame, None):
            context = frame.sparkSession.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
            free_finished_steps(frame.sparkSession)


@contextmanager
def python_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Inside, steps that run hand Python functions at most ``rows`` rows at once, which bounds the memory of wide results."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)
