"""Checkpointing of intermediate results to shared storage, so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillbook.filesystem import Folder


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = f"{tempfile.gettempdir()}/tillbook-{uuid.uuid4().hex}"
        Folder(spark, root).create_until_exit()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a unique shared directory that is deleted when the application exits, and return its path."""
    folder = Folder(
        spark, f"{get_shared_root(spark)}/tillbook-{label}-{uuid.uuid4().hex}"
    )
    folder.create_until_exit()
    return folder.path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``. Use for results that are reused or must not change between reads."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def checkpoint_as_parquet(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` as Parquet, giving downstream steps column pruning and accurate size statistics."""
    path = f"{create_scratch_dir(df.sparkSession, 'table')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
