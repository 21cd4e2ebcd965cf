"""Spark session defaults and the shared folders a job may write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around.  Adaptive execution re-plans joins at
# run time (broadcast when a side proves small, split skewed partitions) and
# coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app_name: str = "sellstar",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings and the web UI off."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    In local mode, where the machine's disk is the whole cluster, a fresh
    temporary folder stands in when the setting is absent.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if _is_local(spark):
        return tempfile.mkdtemp(prefix="sellstar-")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run's own files."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def keep(frame: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write a table that several steps read to the cluster's shared folder, and read it there.

    It is computed once, survives the loss of executors, and its size is known to the planner.  Columns
    are compressed, and each step reads only those it needs.
    """
    path = f"{scratch_dir(frame.sparkSession, name)}/table"
    frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the cluster's checkpoint folder and cut its lineage.

    Used where one intermediate result feeds several later steps, so it is
    computed once and survives the loss of an executor.  The folder comes from
    the session (``spark.checkpoint.dir``); in local mode a fresh temporary
    folder stands in when it is unset.  A cluster needs the setting.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif _is_local(spark):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="sellstar-checkpoints-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return df.checkpoint(eager=True)
