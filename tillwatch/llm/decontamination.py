"""Benchmark contamination detection, including paraphrased items, using latent semantic retrieval.

1. Split items and documents into passages and encode them as TF-IDF vectors over the benchmark vocabulary, since
   other words cannot increase similarity to an item. Frequencies are computed over the whole corpus.
2. Fit the latent space with a distributed randomised SVD of all passages. The benchmark and the corpus are weighted
   equally, so items remain distinguishable regardless of corpus size.
3. Compute the cosine similarity between each window of two adjacent document passages and every item passage.
4. Confirm a candidate if the longest common subsequence covers most of the item passage, or if it covers half and
   the document also contains the item's answer.

The corpus is scanned three times per eight benchmark slices and is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm import latent
from tillwatch.llm.frames import (
    map_texts,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
)
from tillwatch.llm.kernels.hashing import SPACE, KeyIndex, word_hashes
from tillwatch.llm.kernels.ragged import (
    Ragged,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from tillwatch.llm.kernels.sparse import SparseMatrix, count_matrix
from tillwatch.workspace import stage_to_parquet

# An item passage has one bit per word in a 32-bit mask.
PASSAGE_WORDS = 32
MATCH_TYPE = (
    "struct<item_id: bigint, cosine: double, overlap: double, answer_found: boolean>"
)

_WORD_TRANSLATION = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else SPACE for byte in range(256)
)
_CLOZE_WORDS = 3
_BLOCK_SIZE = 1024
_INDEXES_PER_TASK = 8
_OTHER_WORD, _NO_WORD = -1, -2


@dataclass(frozen=True)
class SearchSettings:
    """Latent space rank and thresholds for candidate retrieval and match verification."""

    rank: int = 128
    min_cosine: float = 0.35
    # Fraction of an item passage's words that must match in order, without and with the item's answer present.
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    # Matches with fewer words than this are indistinguishable from chance.
    min_words: int = 8
    # Approximate benchmark bytes per index; larger benchmarks are searched slice by slice. Increase this together
    # with the rank: false-positive candidates grow quickly beyond about five passages per dimension.
    slice_bytes: int = 96 << 10
    seed: int = 42


def _hash_words(texts: pa.Array) -> Ragged:
    """Hash the lowercased words, treating punctuation (including U+0080-00BF and U+2000-2FFF) as separators."""
    lowercased = from_binary(pc.utf8_lower(texts))
    data = lowercased.values.copy()
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        data[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = SPACE
    return word_hashes(Ragged(data, lowercased.offsets).to_binary(), _WORD_TRANSLATION)


def _tf_idf(counts: SparseMatrix, idf: np.ndarray) -> SparseMatrix:
    return counts.with_values((1 + np.log(counts.values)) * idf[counts.columns])


def _passage_counts(terms: Ragged, n_terms: int) -> tuple[SparseMatrix, Ragged]:
    """Split texts into consecutive passages and return their term counts and start offsets, the latter per text."""
    n_passages = -(-terms.lengths // PASSAGE_WORDS)
    starts = (
        np.repeat(terms.offsets[:-1], n_passages)
        + concat_ranges(0, n_passages) * PASSAGE_WORDS
    )
    in_vocab = Ragged(terms.values, np.append(starts, len(terms.values))).where(
        terms.values != _OTHER_WORD
    )
    return count_matrix(
        in_vocab.owners(), in_vocab.values, (len(starts), n_terms)
    ), Ragged(starts, lengths_to_offsets(n_passages))


class BenchmarkSlice:
    """A benchmark slice with its vocabulary, answers and items split into evenly sized passages."""

    def __init__(self, items: pa.RecordBatch):
        words = _hash_words(items["text"])
        answers = _hash_words(items["answer"])
        self.item_ids = items["item_id"]
        self.vocabulary = KeyIndex(np.unique(words.values))
        suffixes = [
            words.row(item)[-_CLOZE_WORDS:].tobytes() for item in range(len(items))
        ]
        self.answers = [
            answers.row(item).tobytes() or suffix
            for item, suffix in enumerate(suffixes)
        ]

        n_passages = -(-words.lengths // PASSAGE_WORDS)
        self.items = np.repeat(np.arange(len(items)), n_passages)
        relative_starts = (
            concat_ranges(0, n_passages)
            * words.lengths[self.items]
            // n_passages[self.items]
        )
        offsets = np.append(
            words.offsets[self.items] + relative_starts, len(words.values)
        )
        terms = Ragged(self.vocabulary.find(words.values), offsets)
        self.lengths = terms.lengths
        self.counts = count_matrix(
            terms.owners(), terms.values, (terms.n_rows, len(self.vocabulary))
        )
        self.passages = np.full((terms.n_rows, PASSAGE_WORDS), _NO_WORD, np.int32)
        self.passages[terms.owners(), terms.places()] = terms.values

    def terms_of(self, words: Ragged) -> Ragged:
        """Map each word hash to its vocabulary index."""
        return Ragged(self.vocabulary.find(words.values), words.offsets)

    def count_terms(self, words: Ragged) -> SparseMatrix:
        """Return per-passage term counts for arbitrary texts, using this slice's vocabulary."""
        return _passage_counts(self.terms_of(words), len(self.vocabulary))[0]


class LatentIndex(NamedTuple):
    """A benchmark slice with its latent space and passage embeddings."""

    benchmark: BenchmarkSlice
    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray


class _PartialIndex:
    """The benchmark side of a slice's SVD, including the ``basis`` used to sketch the corpus."""

    def __init__(
        self,
        benchmark: BenchmarkSlice,
        corpus_idf: np.ndarray,
        settings: SearchSettings,
    ):
        # Use the larger IDF, otherwise a heavily duplicated leak would downweight its own words and go undetected.
        benchmark_idf = latent.smoothed_idf(
            np.bincount(benchmark.counts.columns), benchmark.counts.shape[0]
        )
        self.benchmark = benchmark
        self.idf = np.maximum(corpus_idf, benchmark_idf)
        self.rank = settings.rank
        self.items = items = _tf_idf(benchmark.counts, self.idf)
        # Weight all distinct item passages equally so that short ones are not underrepresented in the latent space.
        _, inverse, counts = np.unique(
            benchmark.passages, axis=0, return_inverse=True, return_counts=True
        )
        sq_norms = np.bincount(items.rows, items.values**2)
        self.energy = sq_norms.mean()
        self.levelled = items.with_values(
            items.values * np.sqrt(self.energy / sq_norms / counts[inverse])[items.rows]
        )
        # A power iteration on the benchmark alone is nearly free, and saves one over the corpus.
        initial_basis = latent.random_basis(
            len(benchmark.vocabulary), settings.rank, settings.seed
        )
        self.basis = latent.orthonormalize(
            latent.gram_product(self.levelled, initial_basis)
        )

    def completed(self, corpus_sketch: np.ndarray) -> LatentIndex:
        """Build the final index from the product of the corpus's mean Gram matrix and ``basis``."""
        sketch = (
            corpus_sketch
            + latent.gram_product(self.levelled, self.basis) / self.items.shape[0]
        )
        axes = latent.sketched_svd(self.basis, sketch, self.rank).axes
        # The leading axes only capture a passage's language, so downweight axes that many passages load on.
        axes /= np.maximum(
            np.square(self.levelled.times(axes)).sum(axis=0) / self.energy, 1
        )
        return LatentIndex(self.benchmark, self.idf, axes, self.items.times(axes))


def build_indexes(
    docs: DataFrame, slices: Sequence[BenchmarkSlice], settings: SearchSettings
) -> list[LatentIndex]:
    """Fit each slice's latent space on its passages and those of ``docs``. All slices share two corpus scans."""

    def count_terms(texts: pa.Array) -> Iterator[SparseMatrix]:
        words = _hash_words(texts)
        return (slice_.count_terms(words) for slice_ in slices)

    corpus_idfs = latent.compute_idf_per_matrix(
        docs, count_terms, [len(slice_.vocabulary) for slice_ in slices]
    )
    partial_indexes = [
        _PartialIndex(slice_, idf, settings) for slice_, idf in zip(slices, corpus_idfs)
    ]
    idfs = [index.idf for index in partial_indexes]
    bases = [index.basis for index in partial_indexes]
    sketches = latent.mean_gram_product_per_matrix(
        docs, lambda texts: map(_tf_idf, count_terms(texts), idfs), bases
    )
    return [index.completed(sketch) for index, sketch in zip(partial_indexes, sketches)]


def _find_candidates(
    windows: np.ndarray, passages: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield blocks of (window, passage, cosine) for all pairs of latent vectors that reach ``min_cosine``.

    A single shared word could give a high cosine, so the window norm is floored at that of half the passage's words.
    """
    window_norms = np.linalg.norm(windows, axis=1)
    passage_norms = np.linalg.norm(passages, axis=1)
    for start in range(0, len(passages), _BLOCK_SIZE):
        block = slice(start, start + _BLOCK_SIZE)
        products = windows @ passages[block].T
        norms = passage_norms[block]
        min_norms = passage_norms[block] * math.sqrt(0.5)
        rows, columns = np.divmod(
            np.flatnonzero(products > min_cosine * norms * min_norms), products.shape[1]
        )
        cosines = products[rows, columns] / (
            norms[columns] * np.maximum(min_norms[columns], window_norms[rows])
        )
        candidates = np.flatnonzero(cosines >= min_cosine)
        for chunk in np.split(
            candidates, range(_BLOCK_SIZE, len(candidates), _BLOCK_SIZE)
        ):
            yield rows[chunk], start + columns[chunk], cosines[chunk]


def longest_common_subsequences(
    passages: np.ndarray, regions: np.ndarray, spans: np.ndarray
) -> np.ndarray:
    """Return, per row, the maximum LCS length between the passage and any ``spans`` consecutive words of the region.

    Uses the bit-parallel recurrence of Crochemore et al. (2001), vectorised over all start positions.
    """
    masks = np.packbits(
        regions[:, :, None] == passages[:, None], axis=2, bitorder="little"
    ).view("<u4")[:, :, 0]
    unmatched = np.full(masks.shape, 0xFFFFFFFF, np.uint32)
    for step in range(spans.max(initial=0)):
        states = unmatched[:, : masks.shape[1] - step]
        matches = states & masks[:, step:] * (step < spans)[:, None]
        states[:] = (states + matches) | (states - matches)
    return np.bitwise_count(~unmatched).max(axis=1)


def _search_index(
    words: Ragged, index: LatentIndex, settings: SearchSettings
) -> pa.Array:
    """Return one list per text, containing the best match for each item found in that text."""
    benchmark = index.benchmark
    terms = benchmark.terms_of(words)
    counts, starts = _passage_counts(terms, len(benchmark.vocabulary))
    windows = _tf_idf(counts, index.idf).times(index.axes)
    window_docs = starts.owners()
    windows[:-1] += windows[1:] * (window_docs[:-1] == window_docs[1:])[:, None]

    alignments = []
    for rows, passages, cosines in _find_candidates(
        windows, index.vectors, settings.min_cosine
    ):
        docs, lengths = window_docs[rows], benchmark.lengths[passages]
        positions = (
            starts.values[rows, None]
            + np.arange(3 * PASSAGE_WORDS)
            - PASSAGE_WORDS // 2
        )
        in_bounds = (positions >= terms.offsets[docs, None]) & (
            positions < terms.offsets[docs + 1, None]
        )
        regions = np.where(
            in_bounds, terms.values.take(positions, mode="clip"), _OTHER_WORD
        )
        lcs = longest_common_subsequences(
            benchmark.passages[passages], regions, lengths + lengths // 2
        )
        eligible = (lcs >= settings.min_words) & (
            lcs >= settings.min_overlap_with_answer * lengths
        )
        alignments.append(
            [
                column[eligible]
                for column in (docs, benchmark.items[passages], cosines, lcs / lengths)
            ]
        )

    docs, items, cosines, overlaps = map(np.concatenate, zip(*alignments))
    order = np.lexsort((-cosines, -overlaps, items, docs))
    best = order[run_offsets(docs[order], items[order])[:-1]]
    has_answer = np.array(
        [benchmark.answers[items[i]] in words.row(docs[i]).tobytes() for i in best],
        bool,
    )
    confirmed = has_answer | (overlaps[best] >= settings.min_overlap)
    best = best[confirmed]
    fields = [
        benchmark.item_ids.take(items[best]),
        cosines[best].astype(float),
        overlaps[best],
        has_answer[confirmed],
    ]
    matches = pa.StructArray.from_arrays(
        fields, ["item_id", "cosine", "overlap", "answer_found"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(docs[best], np.arange(words.n_rows + 1)), matches
    )


def _benchmark_slices(
    benchmark: DataFrame, settings: SearchSettings
) -> Iterator[BenchmarkSlice]:
    """Yield the deduplicated benchmark items, hash-partitioned into slices of about ``slice_bytes``."""
    answer = (
        text_or_empty("answer")
        if "answer" in benchmark.columns
        else F.lit("").alias("answer")
    )
    items = benchmark.select(F.col("item_id").cast("bigint"), text_or_empty(), answer)
    total_bytes = (
        items.agg(F.expr("sum(octet_length(text) + octet_length(answer) + 8)")).first()[
            0
        ]
        or 0
    )
    n_slices = math.ceil(total_bytes / settings.slice_bytes)
    for slice_id in range(n_slices):
        table = (
            items.where(f"pmod(xxhash64(item_id, text), {n_slices}) = {slice_id}")
            .distinct()
            .toArrow()
        )
        for batch in (
            table.sort_by([(name, "ascending") for name in items.columns])
            .combine_chunks()
            .to_batches()
        ):
            if len((slice_ := BenchmarkSlice(batch)).vocabulary):
                yield slice_


def _matches_column(indexes: Sequence[LatentIndex], settings: SearchSettings) -> Column:
    def search_indexes(texts: pa.Array) -> list[list]:
        words = _hash_words(texts)
        matches_by_index = [
            _search_index(words, index, settings).to_pylist() for index in indexes
        ]
        return [[list(chain(*doc_matches)) for doc_matches in zip(*matches_by_index)]]

    return map_texts(search_indexes, f"matches array<{MATCH_TYPE}>", text_or_empty())[
        "matches"
    ]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Add ``matches``, an array of ``MATCH_TYPE`` sorted by item, and ``contaminated``, true if there are any matches.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. An item without an answer is treated as a cloze
    whose last three words are the answer. Case and punctuation are ignored.

    Null or empty texts and items with fewer than ``min_words`` words never match. Texts and items are not truncated.
    Duplicate documents are preserved, and their other columns may be null. A duplicate item is reported once, while
    identical items with different ids are reported under each id. An empty benchmark produces no matches, and an
    empty corpus produces no rows.
    """
    temp_col = temp_column_name()
    result = docs.withColumn(temp_col, F.array().cast(f"array<{MATCH_TYPE}>"))
    for batch_index, slices in enumerate(
        batched(_benchmark_slices(benchmark, settings), _INDEXES_PER_TASK)
    ):
        matches = _matches_column(build_indexes(docs, slices, settings), settings)
        # Stage the results of earlier slices to limit the number of indexes serialised with each task.
        result = (stage_to_parquet(result) if batch_index else result).withColumn(
            temp_col, F.concat(temp_col, matches)
        )
    output_struct = F.struct(
        (F.size(temp_col) > 0).alias("contaminated"),
        F.sort_array(temp_col).alias("matches"),
    )
    return with_struct_fields(result, output_struct).drop(temp_col)
