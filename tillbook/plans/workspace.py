"""Directory layout shared by the batch jobs and the dashboard."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.filesystem import Folder
from tillbook.operators.frames import create_empty_df
from tillbook.quality.status import check_data_availability
from tillbook.scratch import create_scratch_dir
from tillbook.sources.delimited import read_lines
from tillbook.sources.result_files import CLEAN_OUTPUT, RAW_OUTPUT
from tillbook.sources.store import Store


class Workspace:
    """A root directory for the store, staged data and job outputs. Directories are created on first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.store = Store(spark, f"{self.root}/store")
        self.data = f"{self.root}/data"
        self.clean_output = f"{self.root}/{CLEAN_OUTPUT}"
        self.raw_output = f"{self.root}/{RAW_OUTPUT}"
        self.dashboard = f"{self.root}/dashboard"

    def availability(self, now: datetime | None = None) -> DataFrame:
        """Report which collections and directories contain data. Missing ones are marked unavailable without raising."""
        return check_data_availability(
            sales=self.store.sales.read(),
            customers=self.store.customers.read(),
            stored_reports=[
                self.store.product_analysis.read(),
                self.store.city_analysis.read(),
            ],
            staged_lines=self._lines(self.data, "*.{csv,json}"),
            clean_output_lines=self._lines(self.clean_output, "*/part-*"),
            raw_output_lines=self._lines(self.raw_output, "*/part-*"),
            now=now,
        )

    def _lines(self, folder: str, pattern: str) -> DataFrame:
        if Folder(self.spark, folder).count(pattern):
            return read_lines(self.spark, f"{folder}/{pattern}")
        return create_empty_df(self.spark, schemas.make_schema(line=schemas.TEXT))


def scratch_workspace(spark: SparkSession) -> Workspace:
    """Create an empty temporary workspace that lasts until the application ends."""
    return Workspace(spark, create_scratch_dir(spark, "workspace"))
