"""Session-level helpers: where jobs may write their working tables.

Jobs that materialize intermediate tables (bronze, silver, gold, split CSVs)
write them under the shared folder the cluster names in
``spark.checkpoint.dir``; that folder is visible to every executor.  A
machine-local folder is used only for a local-mode session that names none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, as a full URI (set for local sessions only).

    A path without a scheme is one of Spark's default file system, which may not be the local disk.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; jobs need a shared folder for their tables"
            )
        root = tempfile.mkdtemp(prefix="feedline-")
        spark.sparkContext.setCheckpointDir(root)
    return qualified(spark, root)


def qualified(spark: SparkSession, location: str) -> str:
    """A folder's full URI, for code in tasks that doesn't know Spark's default file system."""
    fs, path = _hadoop_path(spark, location)
    return fs.makeQualified(path).toString().rstrip("/")


def _hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def folder_exists(spark: SparkSession, location: str) -> bool:
    fs, path = _hadoop_path(spark, location)
    return fs.exists(path)


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared root."""
    location = f"{shared_root(spark)}/feedline-runs/{job}-{uuid.uuid4().hex[:12]}"
    fs, path = _hadoop_path(spark, location)
    fs.mkdirs(path)
    return location


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read files that every executor sees instead of repeating the work.
    """
    location = f"{new_run_folder(df.sparkSession, job)}/rows"
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def put_in_place(spark: SparkSession, staged: str, location: str) -> str | None:
    """Give a finished table's folder its final name; returns where the folder that had it is now, if one had.

    That folder is kept, for whatever rule old tables are removed by.
    """
    fs, new = _hadoop_path(spark, staged)
    place = spark._jvm.org.apache.hadoop.fs.Path(location)
    replaced = f"{staged}-replaced"
    earlier = spark._jvm.org.apache.hadoop.fs.Path(replaced)
    had_one = fs.exists(place)
    if had_one and not fs.rename(place, earlier):
        raise OSError(f"{location} could not be set aside")
    if not fs.rename(new, place):
        if had_one:
            fs.rename(earlier, place)
        raise OSError(f"{staged} could not be moved to {location}")
    return replaced if had_one else None
