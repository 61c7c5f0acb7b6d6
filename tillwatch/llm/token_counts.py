"""Exact token counts for a byte-level BPE tokenizer, using vectorized merges over ragged arrays.

Each batch of texts is split into pre-tokens, which are deduplicated and flattened into an array of byte symbols.
Each iteration merges the lowest-ranked pair of every pre-token at once, until no mergeable pairs remain. The
remaining symbols are the tokens. No shuffle is required.
"""

from __future__ import annotations

import json
import re
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from tillwatch.llm.frames import map_texts, text_or_empty, with_struct_fields
from tillwatch.llm.kernels.hashing import SPACE, KeyIndex, pair_keys
from tillwatch.llm.kernels.ragged import (
    Ragged,
    code_points,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    text_slices,
)

# Contraction suffixes that the byte-level pre-tokenizer keeps attached to their apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Bytes that map to themselves in a byte-level vocabulary. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# One sample character per pre-tokenizer character class: whitespace, letter, number and other.
_CLASS_SAMPLES = "\ta1!"
_BLANK = 0
_NO_RANK = np.iinfo(np.int32).max
# Pre-tokens are deduplicated within a batch of this size, so each distinct one is merged once per batch.
_BATCH_BYTES = 8 << 20


class BytePairVocabulary(NamedTuple):
    """An array-backed tokenizer. A pair's index in ``pairs`` is its rank; ``merged[rank]`` is its merged symbol."""

    character_classes: np.ndarray
    byte_symbols: np.ndarray
    pairs: KeyIndex
    merged: np.ndarray
    special_strings: re.Pattern | None


def _character_classes() -> np.ndarray:
    """Classify every code point using the tokenizer library, whose Unicode version differs from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    codepoints = np.r_[:SPACE, SPACE + 1 : 0xD800, 0xE000 : sys.maxunicode + 1]
    alphabet = codepoints.astype("<u4").tobytes().decode("utf-32-le")
    classes = np.full(sys.maxunicode + 1, _BLANK, np.uint8)
    for _, (start, end) in pre_tokenize(alphabet):
        classes[codepoints[start:end]] = [
            len(pre_tokenize(sample + alphabet[start])) for sample in _CLASS_SAMPLES
        ].index(1)
    return classes


def load_vocabulary(path: str) -> BytePairVocabulary:
    """Load a tokenizer JSON file. Reject anything but plain byte-level BPE, since its token counts would differ."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")

    token_ids = model["vocab"]
    unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_chars = [
        chr(0x100 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    ]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    left_ids, right_ids, merged_ids = np.array(
        [
            (token_ids[left], token_ids[right], token_ids[left + right])
            for left, right in merges
        ],
        "i4",
    ).T
    special_tokens = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    return BytePairVocabulary(
        _character_classes(),
        np.array([token_ids[char] for char in byte_chars], np.int32),
        KeyIndex(pair_keys(left_ids, right_ids)),
        merged_ids,
        (
            re.compile("|".join(map(re.escape, special_tokens)))
            if special_tokens
            else None
        ),
    )


def _find_special_token_spans(
    texts: pa.Array, offsets: np.ndarray, pattern: re.Pattern | None
) -> np.ndarray:
    """Return the start and end of each special token, as code point offsets from the start of the first text."""
    spans = [
        (offset + match.start(), offset + match.end())
        for text, offset in zip(texts.to_pylist() if pattern else [], offsets)
        for match in pattern.finditer(text)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _pre_token_starts(
    codepoints: np.ndarray, classes: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token starts. ``boundaries`` marks mandatory splits, including the end of the input."""
    is_start = boundaries.copy()
    is_whitespace = classes == _BLANK
    is_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word. If it is a space, it becomes the word's prefix.
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~boundaries[1:-1]
    )
    is_start[last_whitespace] = True
    is_start[last_whitespace + 1] = codepoints[last_whitespace] != SPACE

    apostrophes = np.flatnonzero((codepoints == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~boundaries[matches + offset]]
            matches = matches[codepoints[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start[:-1]


def _pre_tokenize(
    texts: pa.Array, vocabulary: BytePairVocabulary
) -> tuple[pa.Array, np.ndarray]:
    """Return the pre-tokens, with nulls for special tokens, and the number of pre-tokens per text."""
    codepoints = code_points(texts)
    utf8_bytes = from_binary(texts).values
    special_starts, special_ends = _find_special_token_spans(
        texts, codepoints.offsets, vocabulary.special_strings
    ).T
    boundaries = np.zeros(len(codepoints.values) + 1, bool)
    boundaries[np.concatenate([codepoints.offsets, special_starts, special_ends])] = (
        True
    )
    is_start = _pre_token_starts(
        codepoints.values,
        vocabulary.character_classes.take(codepoints.values),
        boundaries,
    )
    is_start[concat_ranges(special_starts + 1, special_ends - special_starts - 1)] = (
        False
    )

    starts = np.flatnonzero(is_start)
    byte_offsets = np.flatnonzero(utf8_bytes & 0xC0 != 0x80)
    pre_tokens = Ragged(
        utf8_bytes, np.append(byte_offsets[starts], len(utf8_bytes))
    ).to_binary()
    if len(special_starts):
        pre_tokens = pre_tokens.take(
            pa.array(np.arange(len(starts)), mask=np.isin(starts, special_starts))
        )
    return pre_tokens, np.diff(np.searchsorted(starts, codepoints.offsets))


def count_symbols_after_merges(
    pre_tokens: Ragged, vocabulary: BytePairVocabulary
) -> np.ndarray:
    """Count the symbols in each non-empty byte sequence after applying all BPE merges."""

    def lookup_ranks(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return vocabulary.pairs.find(pair_keys(left_ids, right_ids)) & _NO_RANK

    symbols = vocabulary.byte_symbols.take(pre_tokens.values)
    lengths = pre_tokens.lengths
    ranks = lookup_ranks(symbols, np.roll(symbols, -1))
    counts = lengths.copy()
    active = np.arange(len(lengths))
    while len(active):
        offsets = lengths_to_offsets(lengths)
        ranks[offsets[1:] - 1] = _NO_RANK
        min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
        repeated_min_ranks = np.repeat(min_ranks, lengths)
        keep_mask = repeated_min_ranks != _NO_RANK
        pair_starts = np.flatnonzero((ranks == repeated_min_ranks) & keep_mask)
        if (np.diff(pair_starts) == 1).any():
            # Pairs overlap in a run like "aaa", so merge every other pair, starting from the left.
            pair_starts = pair_starts[
                Ragged(
                    pair_starts, run_offsets(pair_starts - np.arange(len(pair_starts)))
                ).places()
                % 2
                == 0
            ]

        symbols[pair_starts] = symbols[pair_starts + 1] = merged_ids = (
            vocabulary.merged[ranks[pair_starts]]
        )
        ranks[pair_starts - 1] = lookup_ranks(symbols[pair_starts - 1], merged_ids)
        ranks[pair_starts] = lookup_ranks(
            merged_ids, symbols.take(pair_starts + 2, mode="clip")
        )
        keep_mask[pair_starts + 1] = False

        keep_indices = np.flatnonzero(keep_mask)
        still_active = np.flatnonzero(min_ranks != _NO_RANK)
        lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)[still_active]
        symbols = symbols[keep_indices]
        ranks = ranks[keep_indices]
        active = active[still_active]
        counts[active] = lengths
    return counts


def count_tokens_per_text(
    texts: pa.Array, vocabulary: BytePairVocabulary
) -> np.ndarray:
    """Count the tokens in each text. Requires at least one text."""
    chunks, pre_token_counts = zip(
        *(_pre_tokenize(texts[rows], vocabulary) for rows in text_slices(texts))
    )
    encoded = pa.concat_arrays(chunks).dictionary_encode()
    distinct = encoded.dictionary
    counts = [
        count_symbols_after_merges(from_binary(distinct[rows]), vocabulary)
        for rows in text_slices(distinct, 1 << 18)
    ]
    counts_with_special = np.concatenate([*counts, [1]])
    tokens_per_pre_token = counts_with_special[encoded.indices.fill_null(-1).to_numpy()]
    return Ragged(
        tokens_per_pre_token, lengths_to_offsets(np.concatenate(pre_token_counts))
    ).sums()


def count_tokens(docs: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Add ``n_tokens``: the token count of each text, without BOS/EOS tokens or truncation.

    A special token in the text counts as one token. Null or empty text counts as zero. Each count depends only on
    the row's full text, so duplicate rows are preserved and other columns may be null. Empty input gives empty output.
    """

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        return [count_tokens_per_text(texts, vocabulary)]

    return with_struct_fields(
        docs,
        map_texts(
            count_batch, "n_tokens bigint", text_or_empty(), chunk_bytes=_BATCH_BYTES
        ),
    )
