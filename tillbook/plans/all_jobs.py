"""Main entry point: import the collections, land the CSV files, run both report jobs and check every output."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import money
from tillbook.operators.frames import union_with_label
from tillbook.plans import clean_reports, raw_reports
from tillbook.plans.loading import import_collections
from tillbook.plans.transfer import land_csv_lines
from tillbook.plans.workspace import Workspace
from tillbook.reports.revenue import with_common_names
from tillbook.scratch import checkpoint

log = logging.getLogger(__name__)

SUCCEEDED = "succeeded"
FAILED = "failed"
SKIPPED = "skipped"


class StagesFailed(RuntimeError):
    """Raised when at least one stage fails. ``outcomes`` maps each stage to its final status."""

    def __init__(self, outcomes: dict[str, str]):
        super().__init__(
            ", ".join(f"{stage} {outcome}" for stage, outcome in outcomes.items())
        )
        self.outcomes = outcomes


def run(
    workspace: Workspace,
    json_files: DataFrame,
    sales_lines: DataFrame,
    customer_lines: DataFrame,
) -> DataFrame:
    """Run all stages in order and return the result of ``check_outputs``.

    When a stage fails, only its downstream stages are skipped; ``StagesFailed`` is raised at the end.
    Every stage overwrites its previous output, so the pipeline is safe to rerun after any interruption.
    """
    spark, store = workspace.spark, workspace.store
    outcomes: dict[str, str] = {}

    def run_stage(
        name: str, action: Callable[[], object], depends_on: tuple[str, ...] = ()
    ) -> object:
        result, outcomes[name] = None, SKIPPED
        if all(outcomes[dependency] == SUCCEEDED for dependency in depends_on):
            try:
                result, outcomes[name] = action(), SUCCEEDED
            except Exception:
                log.exception("stage '%s' raised an error", name)
                outcomes[name] = FAILED
        log.info("stage '%s' %s", name, outcomes[name])
        return result

    run_stage("import", lambda: import_collections(store, json_files))
    run_stage(
        "land",
        lambda: land_csv_lines(
            spark, {"sales": sales_lines, "customers": customer_lines}, workspace.data
        ),
    )
    run_stage(
        "clean reports",
        lambda: clean_reports.run(
            spark, workspace.data, workspace.clean_output, line_end="\n"
        ),
        depends_on=("land",),
    )
    run_stage(
        "raw reports",
        lambda: raw_reports.run(
            store.sales.read(), store.customers.read(), store, workspace.raw_output
        ),
        depends_on=("import",),
    )
    metrics = run_stage(
        "check",
        lambda: checkpoint(check_outputs(workspace)),
        depends_on=("clean reports", "raw reports"),
    )
    if FAILED in outcomes.values():
        raise StagesFailed(outcomes)
    return metrics


def check_outputs(workspace: Workspace) -> DataFrame:
    """Read back each output and return its ``row_count``, total ``sale_count`` and total ``revenue``."""
    spark = workspace.spark
    outputs = {
        **{
            f"clean/{name}": df
            for name, df in clean_reports.read(spark, workspace.clean_output).items()
        },
        **{
            f"raw/{name}": df
            for name, df in raw_reports.read(spark, workspace.raw_output).items()
        },
        "store/product_analysis": workspace.store.product_analysis.read(),
    }
    metrics = [
        F.count("*").alias("row_count"),
        money.null_to_zero(F.sum("sale_count")).alias("sale_count"),
        money.amount_or_zero(money.total("revenue")).alias("revenue"),
    ]
    return union_with_label(
        "output",
        {name: with_common_names(df).agg(*metrics) for name, df in outputs.items()},
    )
