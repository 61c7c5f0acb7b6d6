"""Detect and redact PII in a corpus. The tagger scans every character, and no shuffle is needed."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwatch.llm.frames import map_texts, text_or_empty, with_struct_fields
from tillwatch.llm.kernels.tagger import Weights
from tillwatch.llm.pii.model import predict_spans
from tillwatch.llm.pii.patterns import (
    KINDS,
    Span,
    extract_digits,
    is_valid_match,
    find_pattern_spans,
)

FINDING_TYPE = "struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>"

_AT_SIGN_PATTERN = re.compile(r"\w ?(@|[\[(]at[\])]) ?\w")


def _is_plausible(text: str, span: Span) -> bool:
    """Check that a predicted span falls on word boundaries and meets the minimum requirements for its kind."""
    value = text[span.start : span.end]
    if (
        text[max(span.start - 1, 0) : span.start].isalnum()
        or text[span.end : span.end + 1].isalnum()
    ):
        return False
    if span.kind == "email":
        return bool(_AT_SIGN_PATTERN.search(value)) and ("." in value or "dot" in value)
    return (
        9 <= len(extract_digits(value)) <= 15
        if span.kind == "phone"
        else is_valid_match(span.kind, value)
    )


def _merge_findings(text: str, predicted_spans: Sequence[Span]) -> list[tuple]:
    """Combine all regex spans with the plausible predicted spans that do not overlap any of them."""
    pattern_spans = find_pattern_spans(text)
    covered = np.zeros(len(text), bool)
    for span in pattern_spans:
        covered[span.start : span.end] = True
    accepted_spans = [
        span
        for span in predicted_spans
        if _is_plausible(text, span) and not covered[span.start : span.end].any()
    ]
    findings = [(*span, True) for span in pattern_spans] + [
        (*span, False) for span in accepted_spans
    ]
    return sorted(findings, key=lambda finding: (KINDS.index(finding[0]), finding[1]))


def _redact_text(text: str, findings: Sequence[tuple]) -> str:
    """Replace findings with placeholders. Overlapping findings are merged and use the first one's placeholder."""
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(findings, key=lambda finding: finding[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def find_personal_data(docs: DataFrame, weights: Weights) -> DataFrame:
    """Add ``findings``, an array of ``FINDING_TYPE`` ordered by kind and start, and the ``redacted`` text.

    Offsets are in code points and ends are exclusive. ``redacted`` replaces each finding with ``<EMAIL>``, ``<IP>``,
    ``<CARD>`` or ``<PHONE>``, and is null when there are no findings. If a regex span and a tagger span overlap, the
    regex span takes precedence.

    A null or empty text has no findings, and long texts are never truncated. Results depend only on a row's text, so
    duplicate rows are preserved and other columns may be null. Empty input returns an empty DataFrame.
    """

    def detect_and_redact(texts: pa.Array) -> tuple[list, list]:
        predicted_spans = predict_spans(texts, weights)
        findings = [[] for _ in range(len(texts))]
        redacted = [None] * len(texts)
        # No pattern can match a text that has neither a digit nor an at sign.
        for row in {
            *predicted_spans,
            *pc.indices_nonzero(pc.match_substring_regex(texts, "[0-9@]")).to_pylist(),
        }:
            text = texts[row].as_py()
            findings[row] = _merge_findings(text, predicted_spans.get(row, ()))
            redacted[row] = _redact_text(text, findings[row]) if findings[row] else None
        return findings, redacted

    return with_struct_fields(
        docs,
        map_texts(
            detect_and_redact,
            f"findings array<{FINDING_TYPE}>, redacted string",
            text_or_empty(),
        ),
    )
