"""SentencePiece BPE encoding and decoding, with seeded BPE-dropout.

Each candidate merge popped from the priority queue is skipped if a hash of the seed, document, position and piece
falls below the dropout rate (Provilkov et al., "BPE-Dropout", 2020). The same word therefore gets varied
segmentations, and each epoch can use a new seed, while task retries stay deterministic. No shuffle is needed.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillwatch.llm.frames import map_texts, text_or_empty, with_struct_fields
from tillwatch.llm.kernels.agenda import GONE, MergeTable, merge_runs
from tillwatch.llm.kernels.hashing import KeyIndex, mix64, pair_keys
from tillwatch.llm.kernels.ragged import (
    Ragged,
    code_points,
    from_binary,
    from_lists,
    lengths_to_offsets,
    concat_ranges,
)

# The symbol that represents a space in a SentencePiece vocabulary.
_SPACE_MARK = "▁"
# Input that a normalizing or lossy model would alter: repeated spaces, a ligature, a full-width digit, a tab, an emoji.
_PROBE_TEXT = "  a  ﬁ２\t\U0001fae0 "
_PROBE_STRIDE = 16
_CHUNK_BYTES = 1 << 18


class PieceModel(NamedTuple):
    """A SentencePiece model as arrays. ``neighbours`` indexes the character pairs that are adjacent in any piece."""

    character_ids: np.ndarray
    unknown_id: int
    byte_ids: np.ndarray
    neighbours: KeyIndex
    merges: MergeTable
    surfaces: pa.Array
    opens_word: np.ndarray


def load_model(path: str) -> PieceModel:
    """Load a BPE model with identity normalization, a dummy prefix and byte fallback, or raise ``ValueError``."""
    sp = SentencePieceProcessor(model_file=path)
    if sp.normalize(_PROBE_TEXT) != f" {_PROBE_TEXT}".replace(
        " ", _SPACE_MARK
    ) or not sp.is_byte(sp["<0x00>"]):
        raise ValueError(
            f"{path} is not a lossless SentencePiece model with byte fallback."
        )

    pieces = [
        sp.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
        for piece_id in range(len(sp))
    ]
    reserved_checks = (sp.is_byte, sp.is_control, sp.is_unknown, sp.is_unused)
    ids = {
        piece: piece_id
        for piece_id, piece in enumerate(pieces)
        if not any(check(piece_id) for check in reserved_checks)
    }
    priorities = np.unique(
        [-sp.get_score(piece_id) for piece_id in range(len(pieces))],
        return_inverse=True,
    )[1]
    merges = {
        (ids[piece[:split]], ids[piece[split:]]): (int(priorities[piece_id]), piece_id)
        for piece, piece_id in ids.items()
        for split in range(1, len(piece))
        if piece[:split] in ids and piece[split:] in ids
    }
    adjacent_pairs = {
        (ids[pieces[left][-1]], ids[pieces[right][0]]) for left, right in merges
    }

    characters = [piece for piece in ids if len(piece) == 1]
    character_ids = np.full(
        sys.maxunicode + 1, sp.unk_id(), np.min_scalar_type(len(pieces))
    )
    character_ids[list(map(ord, characters))] = [
        ids[character] for character in characters
    ]
    id_to_byte = {sp[f"<0x{byte:02X}>"]: bytes([byte]) for byte in range(256)}
    surfaces = [
        (
            piece.encode()
            if piece in ids
            else id_to_byte.get(piece_id) or sp.decode([piece_id]).encode()
        )
        for piece_id, piece in enumerate(pieces)
    ]
    model = PieceModel(
        character_ids,
        sp.unk_id(),
        np.array(list(id_to_byte), np.int32),
        KeyIndex(pair_keys(*np.array(sorted(adjacent_pairs)).T)),
        MergeTable(merges),
        pa.array(surfaces),
        np.array([piece.startswith(" ") for piece in pieces]),
    )
    # SentencePiece does not expose the model type, so check that our BPE encoding matches it on a vocabulary sample.
    sample_text = "".join(list(ids)[::_PROBE_STRIDE])
    if encode_texts(
        pa.array([sample_text]), np.zeros(1, np.int64), model, 0
    ).values.tolist() != sp.encode(sample_text):
        raise ValueError(f"{path} is not a BPE model.")
    return model


def _with_byte_fallback(
    ids: Ragged, unknown_codepoints: np.ndarray, model: PieceModel
) -> Ragged:
    """Replace each unknown token with the UTF-8 byte tokens of its code point."""
    data = np.frombuffer(
        unknown_codepoints.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    widths = np.ones(len(ids.values), np.int64)
    widths[ids.values == model.unknown_id] = np.diff(
        np.flatnonzero(data & 0xC0 != 0x80), append=len(data)
    )
    expanded_ids = np.repeat(ids.values, widths)
    expanded_ids[expanded_ids == model.unknown_id] = model.byte_ids[data]
    return Ragged(expanded_ids, lengths_to_offsets(widths)[ids.offsets])


def encode_texts(
    texts: pa.Array, text_keys: np.ndarray, model: PieceModel, dropout: float
) -> Ragged:
    """Encode each text as piece ids, with dropout seeded by its 64-bit key."""
    prefixed = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
    )
    codepoints = code_points(prefixed)
    symbols = model.character_ids.take(codepoints.values).astype(np.int32)
    unknown_codepoints = codepoints.values[symbols == model.unknown_id]

    # Characters that are never adjacent in a piece cannot merge, so the runs between such boundaries are independent.
    is_boundary = np.ones(len(symbols) + 1, bool)
    is_boundary[1:-1] = model.neighbours.find(pair_keys(symbols[:-1], symbols[1:])) < 0
    is_boundary[codepoints.offsets] = True
    position_keys = mix64(concat_ranges(text_keys, codepoints.lengths).view(np.uint64))
    merge_runs(
        symbols, np.flatnonzero(is_boundary), position_keys, model.merges, dropout
    )

    ids = Ragged(symbols, codepoints.offsets).where(symbols != GONE)
    return (
        _with_byte_fallback(ids, unknown_codepoints, model)
        if len(unknown_codepoints)
        else ids
    )


def decode_ids(ids: Ragged, model: PieceModel) -> pa.Array:
    """Decode each sequence of piece ids to bytes, stripping the leading space added during encoding."""
    ids = ids.where(
        (from_binary(model.surfaces).lengths > 0).take(ids.values, mode="clip")
    )
    pieces = from_binary(model.surfaces.take(ids.values))
    joined = Ragged(pieces.values, pieces.offsets[ids.offsets]).to_binary()
    has_prefix = ids.lengths > 0
    has_prefix[has_prefix] = model.opens_word[ids.values[ids.offsets[:-1][has_prefix]]]
    return pc.if_else(has_prefix, pc.binary_replace_slice(joined, 0, 1, b""), joined)


def encode(
    docs: DataFrame, model: PieceModel, dropout: float = 0.1, seed: int = 42
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``lossless``, which indicates whether the ids round-trip to the text.

    With ``dropout`` 0 the ids match the SentencePiece library's, and with 1 there is one piece per character. The only
    difference is a literal U+2581: the library turns it into a space, while byte fallback preserves it here.

    A null or empty text has no ids, and texts are never truncated. Segmentation depends only on ``seed``, ``doc_id``
    and the text, so duplicate rows are preserved and get identical ids. A null ``doc_id`` is a valid key. Ties
    between merges with equal scores go to the leftmost. Empty input produces empty output.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout must be between 0 and 1.")

    def encode_and_verify(texts: pa.Array, keys: pa.Array) -> tuple:
        ids = encode_texts(texts, keys.to_numpy(), model, dropout)
        return (
            ids.to_lists(),
            ids.lengths,
            pc.equal(decode_ids(ids, model), texts.cast(pa.binary())),
        )

    schema = "token_ids array<int>, n_tokens bigint, lossless boolean"
    key = F.xxhash64(F.lit(seed), "doc_id")
    return with_struct_fields(
        docs,
        map_texts(
            encode_and_verify, schema, text_or_empty(), key, chunk_bytes=_CHUNK_BYTES
        ),
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column.

    A null or empty list decodes to an empty string. Control pieces and null ids are skipped, and byte pieces that
    are not valid UTF-8 become U+FFFD. An out-of-vocabulary id is treated as the unknown piece.
    """

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        ids = from_lists(token_ids)
        valid_ids = np.where(
            (ids.values >= 0) & (ids.values < len(model.surfaces)),
            ids.values,
            model.unknown_id,
        )
        decoded = decode_ids(Ragged(valid_ids, ids.offsets), model)
        return pa.array(
            [data.decode(errors="replace") for data in decoded.to_pylist()], pa.string()
        )

    return with_struct_fields(
        encoded,
        F.struct(
            F.arrow_udf(decode_batch, "string")(F.array_compact("token_ids")).alias(
                "text"
            )
        ),
    )
