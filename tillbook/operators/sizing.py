"""Broadcast and partitioning helpers based on Spark's size estimates. They affect performance, never results."""

from pyspark.sql import DataFrame


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def fits_broadcast(df: DataFrame, times: int = 1) -> bool:
    """Whether the frame, taken ``times`` over, is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        _estimate_size_bytes(df) * times
        <= _get_sql_conf(df).autoBroadcastJoinThreshold()
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Use after ``explode``, where Spark's size estimate ignores the added rows."""
    return df.hint("merge")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for the DataFrame's session."""
    return _get_sql_conf(df).numShufflePartitions()


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition an input that fits in one scan split across all cores, ahead of expensive per-row work.

    Larger inputs are already partitioned by the scan and are not shuffled.
    """
    if _estimate_size_bytes(df) > _get_sql_conf(df).filesMaxPartitionBytes():
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
