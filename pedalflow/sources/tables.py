"""Table sinks and the shared storage folder.

Stored tables lie under a warehouse root.  Writes replace a table whole, in one
step that readers never see half done (see ``sources.store``), or replace only
the partitions a run produced (dynamic partition overwrite), so a rerun or a
restart after a failure never adds duplicate rows.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession

from pedalflow.sources.store import Store

WAREHOUSE_CONF = "spark.pedalflow.warehouse"
TABLE = "table"  # name of the only table in a store of one


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Falls back to the checkpoint directory set on the SparkContext.  Raises
    when neither is set: a machine-local temporary folder is not safe on a
    cluster, so the caller has to name one.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def warehouse_root(spark: SparkSession, data_dir: str | None = None) -> str:
    """Root folder for stored tables.

    ``spark.pedalflow.warehouse`` when set; otherwise a folder inside the
    shared folder, one per input data folder so that runs over different
    inputs never mix their tables.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = os.path.join(shared_folder(spark), "pedalflow-warehouse")
    if data_dir is not None:
        place = data_dir if re.match(r"[A-Za-z][\w+.-]*:", data_dir) else os.path.abspath(data_dir)
        tag = hashlib.sha1(place.encode()).hexdigest()[:12]
        root = os.path.join(root, tag)
    return root


def table_path(root: str, name: str) -> str:
    return os.path.join(root, name)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` whole and return it read back; until it is complete readers find the old one."""
    draft = Store(df.sparkSession, path).draft()
    stored = draft.replace(TABLE, df)
    draft.publish()
    return stored


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`overwrite_table` stored at ``path``."""
    return Store(spark, path).read(TABLE)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` replacing only the partitions it contains.

    Other partitions are left as they are, so appending a run whose id was
    already written replaces that run instead of adding copies.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def file_version(spark: SparkSession, path: str) -> str | None:
    """Length and time of change of the single file at ``path``; None for a folder of part files."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    status = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hadoop_path)
    return None if status.isDirectory() else f"{status.getLen()}-{status.getModificationTime()}"
