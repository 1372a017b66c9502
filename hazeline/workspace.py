"""Shared working storage that survives executor loss, located at ``spark.checkpoint.dir``."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session runs locally rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. If unset, only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local_session(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hazeline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique output path for one run of a job."""
    return f"{shared_folder(spark)}/hazeline/{job_name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage with a reliable checkpoint, which survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table instead of a checkpoint, for use in iterative self-joins.

    A checkpoint inherits its plan's size estimate, which a self-join squares on every iteration until planning stalls.
    """
    path = run_folder(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
