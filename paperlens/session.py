"""Where jobs keep intermediate and output data.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can
reach.  Jobs that cut lineage, keep streaming progress or write their own
datasets without being told where, put them under that folder.  A session
that names no such folder gets one under its warehouse directory, which is
shared storage on a cluster as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job scratch data.

    The session's checkpoint folder, from ``setCheckpointDir`` or
    ``spark.checkpoint.dir``.  Without one, a folder under the warehouse; a
    cluster whose warehouse is a local path has no folder that all executors
    reach, and gets an error that says so.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        if not sc.master.startswith("local") and (root.startswith("file:") or ":/" not in root):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors reach; {root} is local")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/paperlens/{job}/{uuid.uuid4().hex}"


def materialise(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under a fresh folder of the shared checkpoint
    root and return it read back.

    This cuts lineage like ``DataFrame.checkpoint()`` but writes columnar
    files, which is much faster for large row counts than checkpointing the
    underlying RDD, and survives the loss of any executor.
    """
    path = run_folder(df.sparkSession, job)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialise_at(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, a new folder, and return it read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run wrote with :func:`materialise_at` and no longer reads."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
