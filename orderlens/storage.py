"""Where jobs keep intermediate and stored tables.

Jobs that cut lineage, store tables or run streams write under the shared
folder named by the session's ``spark.checkpoint.dir``; on a cluster that is a
distributed file system every executor can reach. Only a local session with no
such setting (as in tests) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="orderlens-")
    sc.setCheckpointDir(root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into reliable checkpoint storage and cut its lineage,
    so several passes over it (sampling, counting, ranking) read one copy and
    a lost executor recomputes nothing upstream."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def workspace(spark: SparkSession, name: str) -> str:
    """A folder for a job's stored tables and stream state, under the shared root."""
    return f"{checkpoint_root(spark)}/orderlens/{name}"


def fresh_workspace(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job."""
    return f"{workspace(spark, name)}/run-{uuid.uuid4().hex[:12]}"


def store_columns(df: DataFrame, name: str) -> DataFrame:
    """Like ``materialize``, but kept as a Parquet table: far smaller for rows that
    repeat values, and later passes read only the columns they need."""
    target = fresh_workspace(df.sparkSession, name)
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)
