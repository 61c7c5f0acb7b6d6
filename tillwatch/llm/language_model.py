"""An interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998), trained in Spark without pruning.

Tokens are words, with A-Z lower-cased, plus one end token per text. Trigrams are aggregated twice. Grouping by the
last two tokens yields the bigram continuation counts, from which the per-word totals are derived. Grouping by the
first two yields the trigram counts and each context's backoff statistics. To limit skew, counts are pre-aggregated
before each shuffle and n-grams are never sharded by a single word, so the load that a frequent word or phrase puts on
a task is bounded by its distinct trigrams.

Each shard is written to shared storage as sorted hash arrays, which the scoring workers memory-map.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm import exchange
from tillwatch.llm.frames import low_footprint_config, total_text_bytes
from tillwatch.llm.hash_tables import (
    ENTRY_BYTES,
    MemoryMappedTable,
    can_memory_map,
    write_shard,
)
from tillwatch.llm.kernels.counting import add_up, sort_and_group
from tillwatch.llm.kernels.hashing import chain, hash_fields, word_hashes
from tillwatch.llm.kernels.ragged import Ragged, lengths_to_offsets, text_slices
from tillwatch.llm.look_ups import (
    LookupPlan,
    LookupRunner,
    LookupRequest,
    lookup_with_shuffle,
    lookup_map_side,
)
from tillwatch.sources.files import SharedPath
from tillwatch.workspace import (
    create_scratch_folder,
    short_lived_staging,
    stage_to_parquet,
)

# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_START, _END = 1, 2
# A count profile is the sum of a set of counts, followed by how many of them are 1, 2, 3, 4 and 5+.
_PROFILE_SIZE = 6
# Per-word counts: frequency, continuation count, and the count profile of the bigrams that start with the word.
_N_WORD_COUNTS = 2 + _PROFILE_SIZE
_PARTIAL_COUNTS_SCHEMA = "place bigint, count bigint"
_SUMMARY_FILE = "model.json"
# Each shard has four files, and Linux limits a process to 65,530 memory maps.
_MAX_MAPPED_SHARDS = 8192


@dataclass(frozen=True)
class LanguageModel:
    """Metadata for a stored model, including its training token count and the count profiles of orders 1 to 3."""

    folder: str
    n_shards: int
    n_tokens: int
    profiles: list[list[int]]

    @property
    def n_words(self) -> int:
        """The vocabulary size: the number of distinct tokens seen in training."""
        return sum(self.profiles[0][1:])

    @property
    def n_bytes(self) -> int:
        """The approximate total size of the shards, assuming about as many contexts as bigrams."""
        n_words, n_bigrams, n_trigrams = (sum(profile[1:]) for profile in self.profiles)
        return ENTRY_BYTES * (n_words + 2 * n_bigrams + n_trigrams)


def discounts(profile: list[int]) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2, 3, 4 and 5+ from the count profile of one n-gram order."""
    estimates = FALLBACK_DISCOUNTS
    if all(profile[1:5]):
        ratio = profile[1] / (profile[1] + 2 * profile[2])
        estimates = [
            count - (count + 1) * ratio * profile[count + 1] / profile[count]
            for count in (1, 2, 3)
        ]
    d1, d2, d3_plus = estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS
    return np.array([0, d1, d2, d3_plus, d3_plus, d3_plus])


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram ending at each token as a (3, n_tokens) array of hashes, and each text's offset into it."""
    chunks = [word_hashes(texts[rows]) for rows in text_slices(texts)]
    offsets = lengths_to_offsets(
        np.concatenate([words.lengths for words in chunks]) + 1
    )
    trigrams = np.empty((3, offsets[-1]), np.uint64)
    np.concatenate(
        [np.insert(words.values, words.offsets[1:], _END) for words in chunks],
        out=trigrams[2],
    )
    for row in (1, 0):
        trigrams[row, 1:] = trigrams[row + 1, :-1]
        trigrams[row, offsets[:-1]] = _START
    return trigrams, offsets


def _count_profiles(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their count profiles, one column per key."""
    sort_order, group_offsets = sort_and_group(keys)
    grouped = Ragged(counts[sort_order].view(np.int64), group_offsets)
    bins = (
        np.minimum(grouped.values, _PROFILE_SIZE - 1) * grouped.n_rows
        + grouped.owners()
    )
    profiles = np.bincount(bins, minlength=_PROFILE_SIZE * grouped.n_rows).reshape(
        _PROFILE_SIZE, -1
    )
    profiles[0] = np.diff(lengths_to_offsets(grouped.values)[group_offsets])
    return keys[sort_order[group_offsets[:-1]]], profiles.view(np.uint64)


def _partial_count_rows(*counts: np.ndarray) -> pa.RecordBatch:
    """Convert a shard's partial counts to rows of ``_PARTIAL_COUNTS_SCHEMA``."""
    flat_counts = np.hstack(counts).astype(np.int64)
    return pa.record_batch({"place": np.arange(len(flat_counts)), "count": flat_counts})


def _sum_partial_counts(counts_df: DataFrame) -> np.ndarray:
    return np.array(
        [
            total
            for _, total in sorted(counts_df.groupBy("place").sum("count").collect())
        ]
    )


@dataclass(frozen=True)
class _NgramCounter:
    """The map and reduce steps that write a model's tables. Each job processes one ``wave`` (a range of shards)."""

    docs: DataFrame
    folder: str
    n_shards: int

    def _with_empty_blocks(self, blocks: DataFrame, wave: range) -> DataFrame:
        """Add an empty block per shard so that empty shards are written too and a missing file is always an error."""
        shards = self.docs.sparkSession.range(wave.start, wave.stop, numPartitions=1)
        return blocks.union(shards.selectExpr("int(id)", "X''"))

    def count_bigrams(self, wave: range) -> DataFrame:
        """Write the bigram continuation counts and return blocks of partial per-word counts."""
        blocks = exchange.blocks_from_texts(
            self.docs, partial(_emit_by_suffix, self.n_shards, wave)
        )
        store = partial(_store_bigrams, self.folder, self.n_shards)
        blocks = self._with_empty_blocks(blocks, wave)
        return stage_to_parquet(
            exchange.reduce_blocks(
                blocks, 4, partial(add_up, n_keys=3), store, exchange.BLOCK_SCHEMA
            )
        )

    def count_words(self, blocks: DataFrame) -> np.ndarray:
        """Write the per-word counts and return the token count followed by the unigram and bigram profiles."""
        blocks = self._with_empty_blocks(blocks, range(self.n_shards))
        store = partial(_store_words, self.folder)
        sum_by_word = partial(add_up, n_keys=1)
        return _sum_partial_counts(
            exchange.reduce_blocks(
                blocks, 1 + _N_WORD_COUNTS, sum_by_word, store, _PARTIAL_COUNTS_SCHEMA
            )
        )

    def count_trigrams(self, wave: range) -> np.ndarray:
        """Write the trigram counts and per-context profiles, and return the sum of those profiles."""
        blocks = exchange.blocks_from_texts(
            self.docs, partial(_emit_by_context, self.n_shards, wave)
        )
        blocks = self._with_empty_blocks(blocks, wave)
        store = partial(_store_trigrams, self.folder)
        return _sum_partial_counts(
            exchange.reduce_blocks(
                blocks, 3, partial(add_up, n_keys=2), store, _PARTIAL_COUNTS_SCHEMA
            )
        )


def _trigrams_for_wave(
    texts: pa.Array, shard_key: slice, n_shards: int, wave: range
) -> np.ndarray:
    """Return the trigrams whose ``shard_key`` tokens hash to a shard in ``wave``."""
    trigrams, _ = _extract_trigrams(texts)
    shards = hash_fields(trigrams[shard_key]) % n_shards
    return trigrams.take(
        np.flatnonzero((shards >= wave.start) & (shards < wave.stop)), axis=1
    )


def _emit_by_suffix(n_shards: int, wave: range, texts: pa.Array) -> pa.RecordBatch:
    trigrams = _trigrams_for_wave(texts, slice(1, 3), n_shards, wave)
    records = add_up(np.vstack([trigrams, np.ones_like(trigrams[0])]), 3)
    return exchange.pack_blocks(records, hash_fields(records[1:3]), n_shards)


def _emit_by_context(n_shards: int, wave: range, texts: pa.Array) -> pa.RecordBatch:
    first, second, third = _trigrams_for_wave(texts, slice(0, 2), n_shards, wave)
    records = add_up(np.stack([chain(first, second), third, np.ones_like(third)]), 2)
    return exchange.pack_blocks(records, records[0], n_shards)


def _store_bigrams(
    folder: str, n_shards: int, shard: int, trigrams: np.ndarray
) -> pa.RecordBatch:
    first_words, second_words, counts, continuations = add_up(
        np.vstack([trigrams[1:], np.ones_like(trigrams[0])]), 2
    )
    write_shard(
        f"{folder}/bigrams",
        shard,
        chain(first_words, second_words),
        continuations[None],
    )
    unigram_records = add_up(np.stack([second_words, counts, np.ones_like(counts)]), 1)
    context_words, profiles = _count_profiles(first_words, continuations)
    context_records = np.vstack([context_words, np.zeros_like(profiles[:2]), profiles])
    words = add_up(
        np.hstack(
            [np.pad(unigram_records, ((0, _PROFILE_SIZE), (0, 0))), context_records]
        ),
        1,
    )
    return exchange.pack_blocks(words, words[0], n_shards)


def _store_words(folder: str, shard: int, words: np.ndarray) -> pa.RecordBatch:
    write_shard(f"{folder}/words", shard, words[0], words[1:])
    _, unigram_profile = _count_profiles(np.zeros_like(words[2]), words[2])
    return _partial_count_rows(
        words[1].sum(), unigram_profile.sum(axis=1), words[3:].sum(axis=1)
    )


def _store_trigrams(folder: str, shard: int, trigrams: np.ndarray) -> pa.RecordBatch:
    write_shard(f"{folder}/trigrams", shard, hash_fields(trigrams[:2]), trigrams[2:])
    contexts, profiles = _count_profiles(trigrams[0], trigrams[2])
    write_shard(f"{folder}/contexts", shard, contexts, profiles)
    return _partial_count_rows(profiles.sum(axis=1))


def fit_language_model(
    docs: DataFrame,
    folder: str | None = None,
    shard_bytes: int = 4 << 20,
    n_waves: int = 3,
) -> LanguageModel:
    """Fit a model and write it to a new ``folder``, or by default to scratch space kept until the application ends.

    One shard is created per ``shard_bytes`` of text. Shards are processed in ``n_waves`` jobs, each of which scans all
    texts and keeps only its own shuffle data on disk. Neither setting affects the scores.

    A null or empty text contributes only its end token, and duplicate rows are each counted. Empty input produces a
    model with an empty vocabulary that assigns the unknown token a probability of 1.
    """
    spark = docs.sparkSession
    model_dir = (
        SharedPath(spark, folder) if folder else create_scratch_folder(spark) / "model"
    )
    if model_dir.exists():
        raise FileExistsError(str(model_dir))
    counter = _NgramCounter(
        docs,
        model_dir.qualified(),
        exchange.shard_count(docs, total_text_bytes(docs), shard_bytes),
    )
    wave_size = -(-counter.n_shards // n_waves)
    waves = [
        range(counter.n_shards)[start : start + wave_size]
        for start in range(0, counter.n_shards, wave_size)
    ]
    with low_footprint_config(spark):
        with short_lived_staging(create_scratch_folder(spark)):
            n_tokens, *lower_orders = counter.count_words(
                reduce(DataFrame.union, map(counter.count_bigrams, waves))
            ).tolist()
        trigram_profile = sum(map(counter.count_trigrams, waves)).tolist()
    model = LanguageModel(
        counter.folder,
        counter.n_shards,
        n_tokens,
        [lower_orders[:_PROFILE_SIZE], lower_orders[_PROFILE_SIZE:], trigram_profile],
    )
    (model_dir / _SUMMARY_FILE).write_text(json.dumps(asdict(model)))
    return model


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a fitted model. The summary file is written last, so a partially written model cannot be loaded."""
    model_dir = SharedPath(spark, folder)
    return LanguageModel(
        **{
            **json.loads((model_dir / _SUMMARY_FILE).read_text()),
            "folder": model_dir.qualified(),
        }
    )


class _Scorer:
    """A worker-side view of a model's tables, whose lookups return interpolation terms instead of raw counts."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.discounts = dict(enumerate(map(discounts, model.profiles), 1))
        self.tables = [
            MemoryMappedTable(f"{model.folder}/words", self._word_terms),
            MemoryMappedTable(f"{model.folder}/bigrams", partial(self._discounted, 2)),
            MemoryMappedTable(f"{model.folder}/contexts", partial(self._weights, 3)),
            MemoryMappedTable(f"{model.folder}/trigrams", partial(self._discounted, 3)),
        ]

    def _discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        return counts - self.discounts[order].take(counts.astype(np.int64), mode="clip")

    def _weights(self, order: int, profiles: np.ndarray) -> np.ndarray:
        """Return the normalizer for discounted counts and the backoff weight for each context profile."""
        normalizer = 1 / np.maximum(profiles[0], 1)
        return np.stack(
            [
                normalizer,
                np.where(
                    profiles[0] > 0, normalizer * (self.discounts[order] @ profiles), 1
                ),
            ]
        )

    def _word_terms(self, counts: np.ndarray) -> np.ndarray:
        normalizer, backoff = self._weights(1, np.array(self.model.profiles[0]))
        probabilities = normalizer * self._discounted(1, counts[1]) + backoff / (
            self.model.n_words + 1
        )
        return np.vstack(
            [np.log10(counts[0] + 1), probabilities, self._weights(2, counts[2:])]
        )

    def inquire(self, texts: pa.Array) -> LookupPlan:
        """Build a lookup plan with one request per table. The start token is appended as the last word key."""
        (first, second, tokens), offsets = _extract_trigrams(texts)
        words = np.append(tokens, np.uint64(_START))
        bigrams = chain(second, tokens)
        contexts = chain(first, second)
        requests = [LookupRequest(keys, keys) for keys in (words, bigrams, contexts)]
        return LookupPlan(
            [*requests, LookupRequest(chain(contexts, tokens), contexts)],
            partial(self._scores, offsets),
        )

    def _scores(
        self,
        offsets: np.ndarray,
        words: np.ndarray,
        bigrams: np.ndarray,
        contexts: np.ndarray,
        trigrams: np.ndarray,
    ) -> list[np.ndarray]:
        log_counts, probabilities = words[:2, :-1]
        prev_indices = np.arange(-1, offsets[-1] - 1)
        prev_indices[offsets[:-1]] = -1
        for (normalizer, backoff), (discounted,) in (
            (words[2:].take(prev_indices, axis=1), bigrams),
            (contexts, trigrams),
        ):
            probabilities = normalizer * discounted + backoff * probabilities

        base_log_probs = log_counts - np.log10(
            self.model.n_tokens + self.model.n_words + 1
        )
        sums = [
            Ragged(values, offsets).sums()
            for values in (
                np.int64(log_counts > 0),
                base_log_probs,
                np.log10(probabilities),
            )
        ]
        return [np.diff(offsets), *sums, 10 ** (-sums[-1] / np.diff(offsets))]


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    max_mapped_bytes: int = 32 << 30,
    batch_bytes: int = 4 << 20,
) -> DataFrame:
    """Add each text's token count (``n_tokens``), in-vocabulary token count (``n_known``) and three score columns.

    ``score`` is the log10 probability of the whole text, and ``perplexity`` is the inverse probability per token.
    ``base_score`` is a baseline: the log10 probability under a unigram model with add-one smoothing. All
    out-of-vocabulary words are scored as a single unknown token.

    A model of up to ``max_mapped_bytes`` on a mounted file system is fully memory-mapped by every worker, so set that
    to what one machine can cache. Otherwise, the n-grams of each ``batch_bytes`` of text are shuffled to the tasks
    that open their shards. Neither setting affects the scores.

    A null or empty text is scored as just its end token. Scores depend only on a row's text, so duplicate rows are
    preserved and other columns may be null. Empty input returns an empty DataFrame.
    """
    schema = "n_tokens bigint, n_known bigint, base_score double, score double, perplexity double"
    scorer = _Scorer(model)
    runner = LookupRunner(
        scorer.tables, model.n_shards, scorer.inquire, schema, batch_bytes
    )
    use_map_side = (
        can_memory_map(model.folder)
        and model.n_bytes <= max_mapped_bytes
        and model.n_shards <= _MAX_MAPPED_SHARDS
    )
    return (
        lookup_map_side(docs, runner)
        if use_map_side
        else lookup_with_shuffle(docs, runner)
    )
