"""Fixed-size shards of training data, shuffled once and reused in every epoch."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.vectors import as_matrix
from tillwatch.operators.features import feature_vector, select_inputs
from tillwatch.operators.ordering import assign_row_numbers
from tillwatch.workspace import (
    get_shuffle_partitions,
    create_small_dataframe,
    stage_to_parquet,
)

# A task holds one shard at a time: about 20 MB of doubles.
SHARD_VALUES = 2_621_440
DEFAULT_COHORT = ""

_LAYOUT_SCHEMA = "cohort string, held_out boolean, first_place bigint, first_slot bigint, n_shards int, cohort_no int"
_PACKED_SCHEMA = "cohort_no int, wave int, cohort string, held_out boolean, number bigint, block binary"
_SHARDS_PER_FILE = 8


class Shard(NamedTuple):
    """A random subset of one cohort's training or validation rows, with one payment per column of ``x``."""

    cohort: str
    held_out: bool
    number: int
    wave: int
    x: np.ndarray


ShardFunction = Callable[[Shard], Iterable[tuple[int, np.ndarray]]]


def _pack_shard(rows: pa.Table) -> pa.Table:
    """Serialize one shard's feature vectors, ordered by ``place``, into a single row."""
    matrix = as_matrix(rows["values"], len(rows["values"][0]))[
        np.argsort(rows["place"].to_numpy())
    ]
    return (
        rows.drop_columns(["slot", "place", "values"])
        .slice(0, 1)
        .append_column("block", [[matrix.T.tobytes()]])
    )


def _unpack_shards(
    batches: Iterator[pa.RecordBatch], n_features: int
) -> Iterator[Shard]:
    for batch in batches:
        for metadata, block in zip(
            batch.select(Shard._fields[:-1]).to_pylist(), batch["block"]
        ):
            yield Shard(
                **metadata, x=np.frombuffer(block.as_buffer()).reshape(n_features, -1)
            )


class ShardedDataset:
    """Training and validation payments, packed into shards on shared storage.

    Rows are assigned in ``draw`` order, so shard contents do not depend on file layout, input order or cluster
    size. Every shard except the last holds a whole number of batches. Shards are grouped into up to ``n_waves``
    waves, and an optional ``cohort`` column, which must have low cardinality, separates populations.
    Each wave and cohort can be read independently.
    """

    def __init__(
        self,
        split_df: DataFrame,
        feature_names: Sequence[str],
        batch_size: int = 1,
        n_waves: int = 1,
        cohort: str | None = None,
        values: int = SHARD_VALUES,
    ):
        self.feature_names = tuple(feature_names)
        rows_per_shard = max(values // len(feature_names) // batch_size, 1) * batch_size
        group_columns = {
            "cohort": F.col(cohort) if cohort else F.lit(DEFAULT_COHORT),
            "held_out": F.expr("split = 'validation'"),
        }
        input_df = select_inputs(
            split_df.where("split != 'unused'").withColumns(group_columns),
            keep=[*group_columns, "draw"],
        )
        # Pack the held-out flag above the random bits, because sorting on one key is much faster than on two.
        keyed_df = input_df.withColumn(
            "draw",
            F.expr("shiftleft(bigint(held_out), 62) + shiftrightunsigned(draw, 2)"),
        )
        numbered_df = assign_row_numbers(
            keyed_df, ["cohort", "draw"] if cohort else ["draw"], "place", start=0
        ).rows

        cohorts, held_out_flags, row_counts = zip(
            *sorted(numbered_df.groupBy(*group_columns).count().collect())
        )
        shard_counts = [math.ceil(n_rows / rows_per_shard) for n_rows in row_counts]
        self.n_waves = {
            name: min(n_shards, n_waves)
            for name, is_held_out, n_shards in zip(
                cohorts, held_out_flags, shard_counts
            )
            if not is_held_out
        }
        self._numbers = {
            name: index for index, name in enumerate(dict.fromkeys(cohorts))
        }
        offsets = accumulate(row_counts, initial=0), accumulate(shard_counts, initial=0)
        layout = zip(
            cohorts,
            held_out_flags,
            *offsets,
            shard_counts,
            map(self._numbers.get, cohorts),
        )

        sharded_df = numbered_df.join(
            F.broadcast(
                create_small_dataframe(split_df.sparkSession, layout, _LAYOUT_SCHEMA)
            ),
            list(group_columns),
        )
        sharded_df = sharded_df.selectExpr(
            "*", f"(place - first_place) DIV {rows_per_shard} AS number"
        )
        wave = F.expr(f"int(number * least(n_shards, {n_waves}) DIV n_shards) AS wave")
        n_partitions = min(sum(shard_counts), get_shuffle_partitions(split_df))
        repartitioned_df = sharded_df.withColumn(
            "slot", F.expr("int(first_slot + number)")
        ).repartitionById(n_partitions, "slot")
        # One-hot encode after the shuffles, so they move only the type and the five numeric columns.
        vector = feature_vector(split_df, feature_names).alias("values")
        shard_groups = repartitioned_df.select(
            "cohort_no", wave, *group_columns, "number", "slot", "place", vector
        ).groupBy("slot")
        packed_df = shard_groups.applyInArrow(_pack_shard, _PACKED_SCHEMA)
        self._packed = stage_to_parquet(
            packed_df, folders=["cohort_no", "wave"], maxRecordsPerFile=_SHARDS_PER_FILE
        )

    def read(
        self, cohorts: Iterable[str] = (DEFAULT_COHORT,), wave: int | None = None
    ) -> DataFrame:
        """Read the packed shards of ``cohorts``, optionally for one wave. Partition pruning skips all other files."""
        cohort_df = self._packed.where(
            F.col("cohort_no").isin([self._numbers[name] for name in cohorts])
        )
        return cohort_df if wave is None else cohort_df.where(F.col("wave") == wave)

    def total(
        self, packed_df: DataFrame, *shard_functions: ShardFunction
    ) -> dict[int, np.ndarray]:
        """Apply each function to the shards in ``packed_df`` in separate tasks, and sum the yielded vectors by key.

        The aggregation runs in Spark, so the driver receives one vector per key regardless of the shard count.
        """
        n_features = len(self.feature_names)

        def compute_partial_sums(shard_function: ShardFunction) -> DataFrame:
            def sum_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                sums = defaultdict(float)
                for shard in _unpack_shards(batches, n_features):
                    for key, vector in shard_function(shard):
                        sums[key] = sums[key] + vector
                if sums:
                    yield pa.record_batch(
                        {"key": list(sums), "vector": list(sums.values())}
                    )

            return packed_df.mapInArrow(
                sum_partition, "key bigint, vector array<double>"
            )

        partial_sums = reduce(
            DataFrame.union, map(compute_partial_sums, shard_functions)
        )
        elements = partial_sums.selectExpr(
            "key", "posexplode(vector) AS (place, value)"
        )
        sums = (
            elements.groupBy("key", "place")
            .agg(F.expr("sum(value) AS value"))
            .toArrow()
            .to_pandas()
        )
        return {
            key: rows.value.to_numpy()
            for key, rows in sums.sort_values("place").groupby("key")
        }
