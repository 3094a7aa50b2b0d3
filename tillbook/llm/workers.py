"""Helpers for running NumPy code in Spark tasks on size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.filesystem import Folder
from tillbook.scratch import create_scratch_dir

# One Arrow array, NumPy array or list per output column, in schema order.
Columns = Sequence

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]

_prepared_app_ids: set[str] = set()
_prepare_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and cap Arrow batches at 4 MB unless a limit is already configured.

    The operators can use tens of bytes of working memory per byte of text.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 4 * 2**20)
    sc = spark.sparkContext
    with _prepare_lock:
        # If the package is not a directory, it was imported from an archive submitted with the application.
        if sc.applicationId not in _prepared_app_ids and _PACKAGE_DIR.is_dir():
            staging_dir = Folder(spark, create_scratch_dir(spark, "code"))
            staging_dir.write_bytes("tillbook-workers.zip", _build_package_archive())
            sc.addPyFile(f"{staging_dir.uri}/tillbook-workers.zip")
            _prepared_app_ids.add(sc.applicationId)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a scalar UDF from a function that maps Arrow arrays to an Arrow array of the same length."""
    prepare_workers(spark)

    def apply_to_arrays(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return F.arrow_udf(apply_to_arrays, return_type)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, skipping empty batches and converting its columns to record batches."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch independently using ``map_partitions``."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Call ``func`` with batches of complete groups, each sorted by ``order``, and the group offsets.

    Unlike ``applyInArrow``, this handles thousands of small groups per call. The caller must bound the group size.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            offsets = np.flatnonzero(
                np.any([differs_from_previous(batch[key]) for key in keys], axis=0)
            )
            if len(offsets) > 1:
                yield from func(batch.slice(0, offsets[-1]), offsets)
            pending = [batch.slice(offsets[-1])]
        for batch in pending:
            yield from func(batch, np.array([0, batch.num_rows]))

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_partition,
        schema,
    )


def differs_from_previous(values: pa.Array) -> np.ndarray:
    """Flag the first value and each value that differs from the previous one, using null-safe equality."""
    current, previous = values[1:], values[:-1]
    differs = pc.coalesce(
        pc.not_equal(current, previous), pc.xor(current.is_null(), previous.is_null())
    )
    return np.concatenate([[True], differs.to_numpy(zero_copy_only=False)])


@cache
def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(path, path.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()
