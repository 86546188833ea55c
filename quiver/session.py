"""Session-level helpers: the shared folder for checkpoints and job scratch space."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints and intermediate tables must live on storage every executor can
    reach, so the library never falls back to a machine-local temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) before running jobs that cut lineage"
        )
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, for one run of a job."""
    return f"{shared_dir(spark)}/quiver/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and return the copy.

    Used where a result is read by several later jobs (per-partition counts then
    positions, k-means iterations) so that a lost executor recomputes from the
    checkpoint, never from a nondeterministic upstream plan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
