"""Scratch space on the cluster's shared storage, for intermediate results that must survive executor loss."""

import re
import tempfile
import uuid
import warnings

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallywing.sources.files import qualify_path


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    is_local = re.fullmatch(r"local(\[.*\])?", sc.master)
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and not is_local:
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    if not folder:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallywing-"))
    folder = qualify_path(spark, folder or sc.getCheckpointDir())
    if folder.startswith("/") and not is_local:
        warnings.warn(
            f"{folder} must be mounted on every machine. If so, write it as file://{folder}.",
            stacklevel=1,
        )
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new folder under `spark.checkpoint.dir`. Only a local session may leave that setting unset."""
    return f"{_get_shared_folder(spark)}/{label}-{uuid.uuid4().hex[:16]}"


def materialize(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back to truncate its lineage."""
    folder = new_scratch_path(df.sparkSession, label)
    df.write.partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` and return it with the named aggregate metrics observed during the write."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, label), observation.get


def materialize_with_count(
    df: DataFrame, label: str, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with its row count, counting only rows that match `where` if given."""
    result_df, metrics = materialize_with_metrics(
        df, label, count=F.count("*") if where is None else F.count_if(where)
    )
    return result_df, metrics["count"]
