"""Publish multiple report directories so that an interrupted run can be detected and resumed.

Each completed directory gets a marker file with its run id. Readers reject output whose markers
come from different runs; a restart with the same run id writes only the missing directories.
"""

import logging
import uuid
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.filesystem import Folder
from tillbook.reports.revenue import revenue_order
from tillbook.session import run_concurrently

log = logging.getLogger(__name__)

_RUN_MARKER = "_RUN"


class IncompleteRun(RuntimeError):
    """Raised when the report directories are not the complete output of a single run."""


def publish(
    spark: SparkSession,
    reports: Mapping[str, DataFrame],
    output_dir: str,
    write: Callable[[DataFrame, str], None],
    run_id: str | None = None,
) -> None:
    """Overwrite each named directory with its report, sorted by revenue in descending order.

    Pass the ``run_id`` of an interrupted run only if its input has not changed since. Without a
    ``run_id``, all reports are rewritten.
    """
    run_id = run_id or uuid.uuid4().hex

    def publish_report(name: str, report: DataFrame) -> None:
        folder = Folder(spark, f"{output_dir}/{name}")
        if folder.read_marker(_RUN_MARKER) == run_id:
            log.info("%s is already complete", folder.path)
            return
        write(report.orderBy(*revenue_order(report)), folder.path)
        folder.write_marker(_RUN_MARKER, run_id)
        log.info("published %s", folder.path)

    run_concurrently(
        spark,
        [partial(publish_report, name, report) for name, report in reports.items()],
    )


def require_complete(
    spark: SparkSession, output_dir: str, names: Iterable[str]
) -> None:
    """Raise ``IncompleteRun`` unless a single run wrote all of the named directories."""
    run_ids = {
        name: Folder(spark, f"{output_dir}/{name}").read_marker(_RUN_MARKER)
        for name in names
    }
    if None in run_ids.values() or len(set(run_ids.values())) > 1:
        raise IncompleteRun(
            f"{output_dir} needs its job run again; its folders come from these runs: {run_ids}"
        )
