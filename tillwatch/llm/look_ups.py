"""Two equivalent strategies for computing per-text results from lookups in sharded hash tables.

Tables that one machine can cache are fully memory-mapped by every worker, which avoids a shuffle. For larger tables,
each batch of texts shuffles its distinct keys to the tasks that open the matching shards and receives the values back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm import exchange
from tillwatch.llm.frames import (
    group_offsets,
    low_footprint_config,
    map_texts,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
)
from tillwatch.llm.hash_tables import MemoryMappedTable
from tillwatch.llm.kernels.ragged import Ragged, from_lists
from tillwatch.schema import column_names
from tillwatch.workspace import stage_to_parquet

_REQUEST_SCHEMA = "batch bigint, source int, shard int, keys array<bigint>"
_RESPONSE_SCHEMA = "batch bigint, source int, shard int, values array<double>"
_ROUTING_KEYS = ("source", "shard")
# Every batch requests the hot keys, so a shard's requests are split across tasks in groups of this many batches.
_BATCHES_PER_LANE = 1 << 20


class LookupRequest(NamedTuple):
    """The keys to look up in one table, and the hashes that route them to shards."""

    keys: np.ndarray
    routing: np.ndarray


class LookupPlan(NamedTuple):
    """One request per table, and a callback that builds the results from the responses (one column per key)."""

    questions: Sequence[LookupRequest]
    finish: Callable[..., Sequence[np.ndarray]]


def _distinct_keys_by_shard(
    request: LookupRequest, n_shards: int
) -> tuple[np.ndarray, Ragged, np.ndarray]:
    """Return the shards to query, the deduplicated keys grouped by shard, and each original key's index into them."""
    keys, first_indices, inverse = np.unique(
        request.keys, return_index=True, return_inverse=True
    )
    shards, positions = exchange.group_by_shard(
        request.routing[first_indices], n_shards
    )
    grouped_indices = np.empty(len(keys), np.int64)
    grouped_indices[positions.values] = np.arange(len(keys))
    return (
        shards,
        Ragged(keys[positions.values].view(np.int64), positions.offsets),
        grouped_indices[inverse],
    )


@dataclass(frozen=True)
class LookupRunner:
    """Task-side steps that compute the ``schema`` columns. ``inquire`` gets about ``batch_bytes`` of whole texts."""

    tables: Sequence[MemoryMappedTable]
    n_shards: int
    inquire: Callable[[pa.Array], LookupPlan]
    schema: str
    batch_bytes: int

    def _look_up(self, table: MemoryMappedTable, request: LookupRequest) -> np.ndarray:
        shards, positions = exchange.group_by_shard(request.routing, self.n_shards)
        return table.look_up(
            request.keys,
            [(shard, positions.row(i)) for i, shard in enumerate(shards.tolist())],
        )

    def compute(self, texts: pa.Array) -> Sequence[np.ndarray]:
        """Compute the results for a batch of texts from shards that stay memory-mapped."""
        requests, finalize = self.inquire(texts)
        return finalize(*map(self._look_up, self.tables, requests))

    def ask(self, texts: pa.Table) -> pa.Table:
        """Build a batch's lookup requests: one row of distinct keys for each table and shard it needs."""
        parts = []
        for table_index, request in enumerate(
            self.inquire(texts["text"].combine_chunks()).questions
        ):
            shards, keys, _ = _distinct_keys_by_shard(request, self.n_shards)
            id_columns = {
                "batch": pa.repeat(texts["batch"][0], len(shards)),
                "source": np.full_like(shards, table_index),
            }
            parts.append(
                pa.table({**id_columns, "shard": shards, "keys": keys.to_lists()})
            )
        return pa.concat_tables(parts)

    def answer(self, requests: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace keys with their values. Requests are sorted by table and shard, so one shard is open at a time."""
        open_shard = lru_cache(1)(
            lambda table_index, shard: self.tables[table_index].open(shard)
        )
        for rows in requests:
            for start, end in pairwise(group_offsets(rows, _ROUTING_KEYS)):
                group = rows[start:end]
                shard, keys = open_shard(
                    *(group[name][0].as_py() for name in _ROUTING_KEYS)
                ), from_lists(group["keys"])
                values = shard.values.T[shard.codes_of(keys.values.view(np.uint64))]
                value_lists = Ragged(
                    values.ravel(), keys.offsets * values.shape[1]
                ).to_lists()
                yield group.drop_columns("keys").append_column("values", value_lists)

    def finish(self, texts: pa.Table, responses: pa.Table) -> pa.Table:
        """Compute a batch's results. Its distinct keys do not depend on row order, so responses can omit them."""
        (requests, finalize), table_values = (
            self.inquire(texts["text"].combine_chunks()),
            [],
        )
        for table_index, request in enumerate(requests):
            _, keys, key_indices = _distinct_keys_by_shard(request, self.n_shards)
            table_responses = responses.filter(
                pc.equal(responses["source"], table_index)
            ).sort_by("shard")
            table_values.append(
                from_lists(table_responses["values"])
                .values.reshape(len(keys.values), -1)
                .T.take(key_indices, axis=1)
            )
        return pa.table(
            [texts["row"], *finalize(*table_values)],
            ["row", *column_names(self.schema)],
        )


def lookup_map_side(docs: DataFrame, runner: LookupRunner) -> DataFrame:
    """Add the result columns without a shuffle by memory-mapping all shards on every worker."""
    results = map_texts(
        runner.compute, runner.schema, text_or_empty(), chunk_bytes=runner.batch_bytes
    )
    return with_struct_fields(docs, results)


def lookup_with_shuffle(docs: DataFrame, runner: LookupRunner) -> DataFrame:
    """Add the result columns using a shuffle, with each task holding one batch or one shard at a time.

    Rows are batched by a hash of their row ID, so duplicate texts are spread across batches.
    """
    row_id_col = temp_column_name()
    staged_docs = stage_to_parquet(
        docs.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    texts = staged_docs.select(F.col(row_id_col).alias("row"), text_or_empty())
    total_bytes = texts.agg(F.expr("sum(octet_length(text) + 8)")).first()[0] or 0
    batch_id = F.expr(
        f"pmod(xxhash64(row), {exchange.shard_count(docs, total_bytes, runner.batch_bytes)})"
    )
    batches = texts.withColumn("batch", batch_id).groupBy("batch")

    requests = batches.applyInArrow(lambda batch: runner.ask(batch), _REQUEST_SCHEMA)
    routed = requests.repartition(
        *_ROUTING_KEYS, F.expr(f"batch DIV {_BATCHES_PER_LANE}")
    )
    with low_footprint_config(docs.sparkSession):
        responses = stage_to_parquet(
            routed.sortWithinPartitions(*_ROUTING_KEYS).mapInArrow(
                runner.answer, _RESPONSE_SCHEMA
            )
        )
        cogrouped = batches.cogroup(responses.groupBy("batch"))
        schema = f"row bigint, {runner.schema}"
        results = stage_to_parquet(
            cogrouped.applyInArrow(
                lambda batch, batch_responses: runner.finish(batch, batch_responses),
                schema,
            )
        )
    return (
        staged_docs.drop(*column_names(runner.schema))
        .join(results.withColumnRenamed("row", row_id_col), row_id_col)
        .drop(row_id_col)
    )
