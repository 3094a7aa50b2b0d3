"""Run a resumable pipeline, so an interrupted application loses at most one stage of work.

Each stage attempt writes to a new directory, ``<output>/<stage>/attempt-<id>``. On success, a completion
marker next to it records that directory and its input. Nothing is overwritten or deleted.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillbook.filesystem import Folder
from tillbook.llm.documents import freeing_shuffles

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_COMPLETION_MARKER = "_FINISHED"


class StageOutput(NamedTuple):
    """The Parquet table written by a stage."""

    name: str
    path: str
    n_rows: int


def run_resumably(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> list[StageOutput]:
    """Run the stages in order on the documents in ``data_dir``, skipping those completed in ``output_dir``.

    Raises ``ValueError`` if a stage was completed from a different input directory. Changes within the
    same directory are not detected, so use a new ``output_dir`` when the documents change.
    """
    outputs = []
    source = Folder(spark, f"{data_dir}/documents.parquet")
    for name, stage in stages:
        stage_dir = Folder(spark, f"{output_dir}/{name}")
        if not stage_dir.exists(_COMPLETION_MARKER):
            attempt = f"attempt-{uuid.uuid4().hex}"
            output_df = stage(spark, spark.read.parquet(source.path), data_dir)
            with freeing_shuffles(spark):
                output_df.write.parquet(f"{stage_dir.path}/{attempt}")
            stage_dir.write_marker(
                _COMPLETION_MARKER, json.dumps({"input": source.uri, "output": attempt})
            )
        marker = json.loads(stage_dir.read_marker(_COMPLETION_MARKER))
        if marker["input"] != source.uri:
            raise ValueError(
                f"{stage_dir.path} was made from {marker['input']}, not from {source.uri}"
            )
        source = Folder(spark, f"{stage_dir.path}/{marker['output']}")
        outputs.append(
            StageOutput(name, source.path, spark.read.parquet(source.path).count())
        )
    return outputs
