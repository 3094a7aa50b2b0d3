"""Dependent rounding using the pivotal method, implemented as a distributed tree reduction.

Based on Deville and Tillé, "Unequal probability sampling without replacement through a splitting
method" (Biometrika, 1998). Undecided units are paired, and mass is transferred between them until one
is empty or full. The direction is random and preserves both expected values. The other unit carries
the residual mass into the next round. Each tree node reduces its units to one and passes it to its
parent, so no task sees more than a few hundred units of a group and the group's total mass is conserved.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm import hashing, ragged
from tillbook.llm.documents import materialize
from tillbook.llm.workers import Columns, map_groups
from tillbook.operators.frames import union_by_name


def pivotal_sample(units: DataFrame, seed: int = 0, node_bits: int = 8) -> DataFrame:
    """Sample rows of (``group``, unique ``unit``, ``size``, ``fraction``) and return the selected ``unit`` values.

    Each unit is selected with probability ``fraction``, except for the last undecided unit in each group,
    which is selected if it is at least half full. A group's total selected size is therefore within half a
    unit of its sum of ``size * fraction``. The sample is deterministic given the rows and ``seed``.
    Each tree node holds about ``2 ** node_bits`` units.
    """
    size = F.col("size").cast("double")
    undecided = units.filter((size > 0) & (F.col("fraction") > 0)).select(
        "group",
        "unit",
        F.xxhash64(F.lit(seed), "unit").alias("draw"),
        size.alias("size"),
        (size * F.col("fraction")).alias("mass"),
    )
    output_schema = ", ".join(
        f"`{name}` {dtype}" for name, dtype in [*undecided.dtypes, ("full", "boolean")]
    )
    max_group_count = (
        undecided.groupBy("group").count().agg(F.max("count")).first()[0] or 1
    )

    selected_dfs = []
    for level_bits in [
        *range((max_group_count - 1).bit_length() - node_bits, 0, -node_bits),
        0,
    ]:
        nodes = undecided.withColumn("node", F.pmod("draw", F.lit(2**level_bits)))
        reduced = materialize(
            map_groups(
                nodes,
                ["group", "node"],
                _reduce_nodes,
                output_schema,
                order=["draw", "unit"],
            )
        )
        selected_dfs.append(reduced.filter(F.col("full")))
        undecided = reduced.filter(~F.col("full")).drop("full")
    return union_by_name(
        [*selected_dfs, undecided.filter(2 * F.col("mass") >= size)]
    ).select("unit")


def _reduce_nodes(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
    """Reduce each tree node to its selected (full) units and its one remaining undecided unit."""
    draws, sizes, masses = (batch[name].to_numpy() for name in ("draw", "size", "mass"))
    masses, is_undecided = run_pivotal_tournament(
        draws.view(np.uint64), sizes, masses, offsets
    )
    output_idx = np.flatnonzero(is_undecided | (masses > 0))
    yield *batch.select(["group", "unit", "draw", "size"]).take(
        output_idx
    ).columns, masses[output_idx], ~is_undecided[output_idx]


def run_pivotal_tournament(
    draws: np.ndarray, sizes: np.ndarray, masses: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Reduce each node's units pairwise, returning the final masses and a mask of the undecided unit in each node."""
    masses = masses.copy()
    node_ids = ragged.row_indices(offsets)
    is_undecided = np.ones(len(masses), bool)
    while len(remaining := np.flatnonzero(is_undecided)) > len(offsets) - 1:
        second_positions = np.flatnonzero(
            ragged.index_in_run(ragged.run_start_mask(node_ids[remaining])) % 2
        )
        first = remaining[second_positions - 1]
        second = remaining[second_positions]
        total = masses[first] + masses[second]
        min_mass = np.maximum(0, total - sizes[second])
        max_mass = np.minimum(total, sizes[first])
        uniform_draw = hashing.combine(draws[first], draws[second]) / 2.0**64
        first_gains = uniform_draw * (max_mass - min_mass) < masses[first] - min_mass
        receiver = np.where(first_gains, first, second)
        donor = np.where(first_gains, second, first)
        masses[receiver] = np.minimum(total, sizes[receiver])
        masses[donor] = total - masses[receiver]
        is_undecided[np.where(total >= sizes[receiver], receiver, donor)] = False
    return masses, is_undecided
