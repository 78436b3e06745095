"""Work directories on shared storage, for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def new_work_path(spark: SparkSession, label: str) -> str:
    """A path that does not exist yet, under the folder named by ``spark.checkpoint.dir``.

    All work folders of an application share one parent, named after its application id, so that
    the cluster's retention policy can expire them together.
    """
    app_id = spark.sparkContext.applicationId
    return f"{_get_checkpoint_root(spark).rstrip('/')}/cellfolio-{app_id}/{label}-{uuid4().hex}"


def materialise(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to a work directory and read them back.

    This truncates the lineage, protects against executor loss, and gives the optimiser accurate
    size statistics for downstream queries.
    """
    spark = rows.sparkSession
    path = new_work_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cellfolio-"))
    return sc.getCheckpointDir()
