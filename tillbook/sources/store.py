"""A store of named Parquet tables under one root directory. Each table supports one writer at a time.

Overwriting a Parquet directory clears it first, so a job that fails midway would lose the table, and
a merge could not read its own target. Each table therefore alternates between two directories, as
does each partition of a partitioned table. New rows are written to the inactive directory and become
visible once the commit file points to it.
"""

import json
import secrets
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.filesystem import Folder
from tillbook.operators.frames import create_empty_df
from tillbook.operators.sizing import get_shuffle_partitions
from tillbook.scratch import create_scratch_dir
from tillbook.session import run_concurrently

_COMMIT_FILES = ("_COMMIT-0", "_COMMIT-1")


class Partitioned(NamedTuple):
    """Rows to store partitioned by the integer SQL expression ``by``, so that partitions can be patched later."""

    rows: DataFrame
    by: str

    @classmethod
    def by_hash(cls, rows: DataFrame, key: str) -> "Partitioned":
        """Hash-partition on ``key``, using the session's shuffle partition count."""
        return cls(rows, f"pmod(hash({key}), {get_shuffle_partitions(rows)})")

    @classmethod
    def by_month(cls, rows: DataFrame, time_col: str) -> "Partitioned":
        return cls(rows, f"year({time_col}) * 100 + month({time_col})")


class PartitionPatch(NamedTuple):
    """The full content of selected partitions. Writing it leaves all other partitions untouched."""

    rows: DataFrame
    partitions: list[int]


TableContent = DataFrame | Partitioned | PartitionPatch


class _TablePart(NamedTuple):
    """Metadata for one DataFrame of a table version. A partition uses slot 0 unless overridden in ``slots``."""

    folder: str
    schema: dict
    partition_columns: Sequence[str]
    by: str | None
    slots: dict[str, int]
    default_slot: int | None = 0

    def slot(self) -> Column:
        def is_in_slot(slot: int) -> Column:
            return F.col("_partition").isin(
                [
                    int(value)
                    for value, assigned in self.slots.items()
                    if assigned == slot
                ]
            )

        default = F.lit(self.default_slot).cast("int")
        return F.coalesce(
            *(F.when(is_in_slot(slot), slot) for slot in set(self.slots.values())),
            default,
        )

    def writer(self, rows: DataFrame) -> DataFrameWriter:
        if not self.by:
            return rows.write.partitionBy(*self.partition_columns)
        rows = rows.withColumn("_partition", F.expr(self.by)).withColumn(
            "_slot", self.slot()
        )
        if self.folder.startswith("ledger"):
            # Sorting lets selective key lookups skip pages using Parquet statistics.
            rows = rows.sortWithinPartitions("_partition", "_slot", *rows.columns[:-2])
        else:
            rows = rows.hint("rebalance", "_partition")
        return rows.write.partitionBy("_partition", "_slot")


class _Commit(NamedTuple):
    """The content of a commit file."""

    version: int
    parts: dict[str, _TablePart]
    batch_id: int | None = None
    appended: bool = False

    @classmethod
    def parse(cls, text: str) -> "_Commit":
        fields = json.loads(text)
        return cls(
            **fields
            | {
                "parts": {
                    name: _TablePart(**part) for name, part in fields["parts"].items()
                }
            }
        )

    def text(self) -> str:
        return json.dumps(
            self._asdict()
            | {"parts": {name: part._asdict() for name, part in self.parts.items()}}
        )


class Table:
    """A stored table. Before the first write, reads return an empty DataFrame with ``schema``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self._folder = Folder(spark, path)

    @property
    def version(self) -> int:
        """The number of commits to the table; 0 if it was never written."""
        return self._last_commit().version

    @property
    def batch_id(self) -> int | None:
        """The id of the input batch that produced the current rows, if the writer provided one."""
        return self._last_commit().batch_id

    def read(self) -> DataFrame:
        """Return the current snapshot. It remains readable until the second subsequent overwrite."""
        parts = self._last_commit().parts
        if parts:
            return self._read_part(parts["rows"])
        if self.schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return create_empty_df(self.spark, self.schema)

    def frames(self) -> list[DataFrame]:
        """Return DataFrames for the rows and for any ledger and state stored with them."""
        return [self._read_part(part) for part in self._last_commit().parts.values()]

    def abandoned_folders(self) -> list[str]:
        """List the orphaned directories of a ledger or state that is no longer part of the table."""
        parts = self._last_commit().parts
        return [
            name
            for name in self._folder.names("{ledger,state}-[01]")
            if name.split("-")[0] not in parts
        ]

    def touched_by(
        self, changes_df: DataFrame, part_name: str = "rows"
    ) -> PartitionPatch:
        """Read the partitions of the 'rows' or 'state' part that are affected by ``changes_df``."""
        part = self._part(part_name)
        partitions = _collect_partition_values(changes_df, part.by)
        return PartitionPatch(
            self._read_part(part, F.col("_partition").isin(partitions)), partitions
        )

    def read_outside(self, patch: PartitionPatch) -> DataFrame:
        """Read all partitions except those in ``patch``."""
        return self._read_part(
            self._part("rows"), ~F.col("_partition").isin(patch.partitions)
        )

    def replace(self, rows: TableContent, batch_id: int | None = None) -> None:
        """Atomically overwrite the table, or only the patched partitions. ``rows`` may be derived from ``read()``."""
        self._commit({"rows": rows}, batch_id=batch_id)

    def clear(self) -> None:
        """Overwrite the table with an empty DataFrame of the declared schema."""
        self.replace(create_empty_df(self.spark, self.schema))

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the rows and any ledger and state with ``transform`` applied, preserving their partitioning."""
        last_commit = self._last_commit()
        transformed = {
            name: (transform(self._read_part(part)), part.by)
            for name, part in last_commit.parts.items()
        }
        contents = {
            name: Partitioned(rows, by) if by else rows
            for name, (rows, by) in transformed.items()
        }
        self.partition_by = last_commit.parts["rows"].partition_columns
        self._commit(
            contents, batch_id=last_commit.batch_id, appended=last_commit.appended
        )

    def append(self, rows: DataFrame) -> None:
        """Append files without modifying existing ones. Not atomic: a failure may leave a partial append."""
        last_commit = self._last_commit()
        if not last_commit.parts:
            return self.replace(rows)
        if "ledger" in last_commit.parts and not last_commit.appended:
            self._switch_to(
                last_commit._replace(version=last_commit.version + 1, appended=True)
            )
        part = last_commit.parts["rows"]
        # Hadoop commits the output of every completed task under the job's attempt id, which is normally
        # 0 for all jobs. A random id avoids committing tasks from an earlier append that was killed.
        writer = part.writer(rows).option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.mode("append").parquet(f"{self.path}/{part.folder}")

    def _last_commit(self) -> _Commit:
        commits = [
            _Commit.parse(text)
            for text in map(self._folder.read_marker, _COMMIT_FILES)
            if text
        ]
        return max(
            commits,
            key=lambda commit: commit.version,
            default=_Commit(version=0, parts={}),
        )

    def _part(self, name: str) -> _TablePart:
        if (part := self._last_commit().parts.get(name)) is None:
            raise RuntimeError(
                f"{self.path} has no {name}; build it before updating it"
            )
        return part

    def _read_part(
        self, part: _TablePart, partition_filter: Column | bool = True
    ) -> DataFrame:
        schema = StructType.fromJson(part.schema)
        path = f"{self.path}/{part.folder}"
        if not part.by:
            return self.spark.read.schema(schema).parquet(path)
        rows = self.spark.read.schema(
            schema.add("_partition", schemas.INT).add("_slot", schemas.INT)
        ).parquet(path)
        return rows.filter((F.col("_slot") == part.slot()) & partition_filter).drop(
            "_partition", "_slot"
        )

    def _commit(
        self,
        contents: Mapping[str, TableContent],
        keep_others: bool = False,
        **metadata,
    ) -> None:
        """Write each part to its inactive location, then commit all parts atomically."""
        last_commit = self._last_commit()
        new_parts = run_concurrently(
            self.spark,
            [partial(self._write, *item, last_commit) for item in contents.items()],
        )
        parts = (last_commit.parts if keep_others else {}) | dict(
            zip(contents, new_parts)
        )
        self._switch_to(_Commit(last_commit.version + 1, parts, **metadata))

    def _write(
        self, name: str, content: TableContent, last_commit: _Commit
    ) -> _TablePart:
        old_part = last_commit.parts.get(name)
        if isinstance(content, PartitionPatch):
            return self._write_patch(content, old_part, last_commit.version)
        rows, by = content if isinstance(content, Partitioned) else (content, None)
        folder = (
            f"{name}-1" if old_part and old_part.folder == f"{name}-0" else f"{name}-0"
        )
        part = _TablePart(
            folder,
            rows.schema.jsonValue(),
            self.partition_by if name == "rows" else (),
            by,
            slots={},
        )
        self._overwrite(part, rows, "static")
        return part

    def _write_patch(
        self, patch: PartitionPatch, old_part: _TablePart, version: int
    ) -> _TablePart:
        inactive_slots = {
            str(value): int(old_part.slots.get(str(value), 0) == 0)
            for value in patch.partitions
        }
        # Rows outside the patch's partitions get a null slot, so they cannot overwrite an active partition.
        write = partial(
            self._overwrite,
            old_part._replace(slots=inactive_slots, default_slot=None),
            patch.rows,
            "dynamic",
        )
        written_partitions, _ = run_concurrently(
            self.spark,
            [partial(_collect_partition_values, patch.rows, old_part.by), write],
        )
        if not set(written_partitions) <= set(patch.partitions):
            raise ValueError(f"a patch of {self.path} has rows outside its partitions")
        # Nothing is written for a partition that is now empty, so assign a never-used slot to avoid stale files.
        empty_slots = {
            str(value): -version
            for value in patch.partitions
            if value not in written_partitions
        }
        return old_part._replace(slots=old_part.slots | inactive_slots | empty_slots)

    def _overwrite(self, part: _TablePart, rows: DataFrame, mode: str) -> None:
        part.writer(rows).mode("overwrite").option(
            "partitionOverwriteMode", mode
        ).parquet(f"{self.path}/{part.folder}")

    def _switch_to(self, commit: _Commit) -> None:
        self._folder.write_marker(_COMMIT_FILES[commit.version % 2], commit.text())


class IncrementalTable(Table):
    """A table that is updated incrementally from new input instead of being recomputed.

    Two parts are committed atomically with its rows: a *ledger* of the input keys already processed,
    which makes repeated or restarted updates idempotent, and any intermediate *state* that the next
    update needs. A plain ``replace`` drops both.
    """

    @property
    def is_built(self) -> bool:
        """Whether the current version has a ledger and can be updated incrementally."""
        return "ledger" in self._last_commit().parts

    @property
    def was_appended_to(self) -> bool:
        """Whether untracked rows were appended since the ledger was last written."""
        return self._last_commit().appended

    def ledger(self) -> DataFrame:
        """Return the keys of all input processed since the last ``rebuild``."""
        return self._read_part(self._part("ledger")).drop("level")

    def state(self) -> DataFrame:
        """Return the intermediate state stored with the current rows."""
        return self._read_part(self._part("state"))

    def rebuild(
        self,
        rows: TableContent,
        absorbed: DataFrame,
        state: TableContent | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the table with ``rows`` and reset the ledger to the processed keys in ``absorbed``."""
        self._commit(
            _build_named_parts(
                rows, Partitioned(_with_level(absorbed, 0), "level"), state
            ),
            batch_id=batch_id,
        )

    def advance(
        self,
        rows: TableContent,
        absorbed: DataFrame,
        state: TableContent | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Commit ``rows`` and add the keys in ``absorbed`` to the ledger. Omitting ``state`` keeps the existing state.

        New keys are compacted into higher levels, like carries in a binary counter. After n updates the
        ledger has about log n levels, and each key has been rewritten at most that many times.
        """
        version = self.version
        levels = list(range(1, (version & -version).bit_length() + 1))
        existing_keys_df = self._read_part(
            self._part("ledger"), F.col("_partition").isin(levels)
        ).drop("level")
        ledger = PartitionPatch(
            _with_level(existing_keys_df.unionByName(absorbed), levels[-1]), levels
        )
        self._commit(
            _build_named_parts(rows, ledger, state), keep_others=True, batch_id=batch_id
        )


def _collect_partition_values(rows: DataFrame, by: str) -> list[int]:
    return [value for [value] in rows.select(F.expr(by)).distinct().collect()]


def _with_level(keys_df: DataFrame, level: int) -> DataFrame:
    return keys_df.withColumn("level", F.lit(level))


def _build_named_parts(
    rows: TableContent, ledger: TableContent, state: TableContent | None
) -> dict[str, TableContent]:
    return {"rows": rows, "ledger": ledger} | (
        {} if state is None else {"state": state}
    )


class Store:
    """The shop's two document collections, two report tables and any other tables under the same root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.sales = self.incremental_table("sales", schemas.SALE_DOCUMENT)
        self.customers = self.table("customers", schemas.CUSTOMER_DOCUMENT)
        self.collections = {"sales": self.sales, "customers": self.customers}
        self.product_analysis = self.incremental_table(
            "product_analysis", schemas.PRODUCT_REPORT
        )
        self.city_analysis = self.incremental_table(
            "city_analysis", schemas.CITY_BUYERS_REPORT
        )

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ) -> Table:
        """Return the table with the given name."""
        return Table(self.spark, f"{self.root}/{name}", schema, partition_by)

    def incremental_table(
        self, name: str, schema: StructType | None = None
    ) -> IncrementalTable:
        """Return the table with the given name, with support for incremental updates."""
        return IncrementalTable(self.spark, f"{self.root}/{name}", schema)


def scratch_store(spark: SparkSession) -> Store:
    """Create an empty temporary store for trial runs on read-only input. It lasts until the application ends."""
    return Store(spark, create_scratch_dir(spark, "store"))
