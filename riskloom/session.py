"""Where the engine keeps intermediate and published data.

The cluster names a shared folder in ``spark.checkpoint.dir``; intermediate
tables and job outputs go below it. Only a local session with no such setting gets
a private temporary folder, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Paths written by store_table, by application.
_STORED: dict[str, list[str]] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session, set up as checkpoint folder."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="riskloom-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root.rstrip("/") + "/checkpoints")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared root for one job's outputs."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def store_table(df: DataFrame, name: str = "table") -> DataFrame:
    """Write a frame once as Parquet in the shared folder and read it back.

    Readers scan only the columns and row groups they need, the files outlive
    the executors that wrote them, and the plan before the write is gone from
    every later plan. ``release_stored`` deletes the files.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    _STORED.setdefault(spark.sparkContext.applicationId, []).append(path)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_side_output(df: DataFrame, name: str) -> str:
    """Write what a job sets aside as ``<name>-<id>`` in the shared folder, and return the path.

    The table is for people to look at later, so ``release_stored`` keeps it.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return path


def release_stored(spark: SparkSession) -> int:
    """Delete the tables ``store_table`` wrote in this application; returns
    how many. Frames that read them cannot be used afterwards."""
    paths = _STORED.pop(spark.sparkContext.applicationId, [])
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for path in paths:
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(conf).delete(target, True)
    return len(paths)


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
