"""Session settings the jobs are tuned for, and lineage cutting.

The jobs never create their own session; a caller passes one in. The settings
below are recommendations for large runs: AQE coalesces small shuffle
partitions, splits skewed join partitions and turns small join sides into
broadcasts after measuring them at run time.
"""

from __future__ import annotations

import re
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
}


SCAN_SETTING = "spark.sql.files.maxPartitionBytes"
# Invoice lines take some fifty times more memory than disk, as their columns repeat.
SCAN_BYTES = 8 << 20

# Folders of the tables that ``materialize`` has written in this process.
_STORED: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def cut_scans(spark: SparkSession) -> None:
    """Let a task scan ``SCAN_BYTES`` at most, unless the session names a size.

    With Spark's own 128 MB the rows of one task do not fit its memory, and
    what sorts or groups them as they are read spills to disk.
    """
    if spark.conf.get(SCAN_SETTING, None) is None:
        spark.conf.set(SCAN_SETTING, str(SCAN_BYTES))


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None)


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables: ``spark.checkpoint.dir``, shared by all executors.

    A session on one machine that names none gets a new temporary folder. Any
    other session must name one, since other machines cannot see a local folder.
    """
    folder = checkpoint_dir(spark)
    if not folder:
        if not re.match(r"local(\[[^,]*(,\s*\d+)?\])?$", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="tillroll-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute a plan once and cut its lineage, as a Parquet table in the shared folder.

    Used where many actions would otherwise rerun a plan (staging feeds every
    normalized table). The table is columnar, so later readers prune columns
    and push filters into the scan, and it lives on the cluster's shared file
    system, so a lost executor costs nothing. ``discard`` removes it.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark).rstrip('/')}/tillroll-tables/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    _STORED[out] = path
    return out


def discard(df: DataFrame) -> None:
    """Remove the table behind a DataFrame that ``materialize`` returned in this process."""
    path = _STORED.pop(df, None)
    if path is not None:
        jvm = df.sparkSession._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(target, True)
