"""Generate labelled training spans from an unannotated corpus.

Corpus excerpts are labelled with the regex patterns. Synthetic values are then injected in the many formats that the
patterns miss, along with hard negatives such as dates, versions and hashes. No injected value comes from a real person.
"""

from __future__ import annotations

import random
import re
import string
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.frames import text_or_empty
from tillwatch.llm.pii.patterns import (
    KINDS,
    Span,
    extract_digits,
    luhn_remainder,
    find_pattern_spans,
)

# Templates by PII kind, with None for hard negatives. Placeholders: # is a digit, N a number up to 255, W a word,
# U a username, D a top-level domain, H a hexadecimal hash and K an uppercase alphanumeric code.
_VALUE_TEMPLATES = {
    "email": (
        "U@W.D",
        "U@W#.W.D",
        "U@W-W.D",
        "U [at] W [dot] D",
        "U(at)W.D",
        "U[at]W[dot]D",
        "U @ W.D",
        "U (at) W.D",
    ),
    "ip": ("N.N.N.N", "N.N.N.N", "N[.]N[.]N[.]N", "N.N.N[.]N"),
    "card": (
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ### #######",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
        "0###/#######",
    ),
    None: (
        "20##-0#-1#",
        "1#.0#.19##",
        "1#:##:##",
        "#.#.",
        "v#.##.#",
        "#,###,###.##",
        "N",
        "(19##)",
        "19##-20##",
        "######",
        "+##%",
        "H",
        "W=H",
        '"H"',
        "K",
        "@W",
        "www.W.D",
        "W.W",
        "(W)",
        "[N]",
    ),
}
_USERNAME_TEMPLATES = ("W", "W.W", "W_W", "W##", "W.##")
_DELIMITER_PAIRS = [("", "")] * 6 + [("", "."), ("", ","), ("<", ">"), ("\n", "\n")]
_EXCERPT_CHARS = 120


class LabelledText(NamedTuple):
    """A text and all of its PII spans."""

    text: str
    spans: list[Span]


def generate_synthetic_value(kind: str | None, rng: random.Random) -> str:
    """Generate a random value of the given kind from one of its templates."""

    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    def render_template(template: str) -> str:
        return re.sub("[#NWUDHK]", lambda match: generators[match[0]](), template)

    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(rng.choice((10, 256, 256)))),
        "W": lambda: random_string(string.ascii_lowercase, 3, 9),
        "U": lambda: rng.choice((str.lower, str.lower, str.title))(
            render_template(rng.choice(_USERNAME_TEMPLATES))
        ),
        "D": lambda: rng.choice(("com", "org", "net", "de", "fr", "es", "example")),
        "H": lambda: random_string("0123456789abcdef", 12, 40),
        "K": lambda: random_string(string.ascii_uppercase + string.digits, 6, 20),
    }
    value = render_template(rng.choice(_VALUE_TEMPLATES[kind]))
    return (
        f"{value[:-1]}{-luhn_remainder([*extract_digits(value[:-1]), 0]) % 10}"
        if kind == "card"
        else value
    )


def inject_synthetic_values(excerpt: str, rng: random.Random) -> LabelledText:
    """Label an excerpt, inserting two synthetic values or hard negatives between words unless it already has PII."""
    if existing_spans := find_pattern_spans(excerpt):
        return LabelledText(excerpt, existing_spans)
    tokens = [(None, word) for word in excerpt.split(" ")]
    insert_index = rng.randint(0, len(tokens))
    for kind in rng.choices([*KINDS, None, None], k=2):
        tokens.insert(
            insert_index + rng.randint(0, 4),
            (kind, generate_synthetic_value(kind, rng)),
        )
    text, spans = "", []
    for kind, token in tokens:
        prefix, suffix = rng.choice(_DELIMITER_PAIRS) if kind else ("", "")
        if kind:
            spans.append(Span(kind, len(text + prefix), len(text + prefix + token)))
        text += f"{prefix}{token}{suffix} "
    return LabelledText(text[:-1], spans)


def bootstrap_examples(
    docs: DataFrame, n_examples: int = 6000, seed: int = 42
) -> list[LabelledText]:
    """Generate ``n_examples`` labelled texts from at most that many short excerpts of randomly sampled documents."""
    start_expr = f"1 + pmod(xxhash64(text, {seed}), greatest(length(text) - {_EXCERPT_CHARS}, 1))"
    excerpts = (
        docs.select(text_or_empty())
        .selectExpr(f"substring(text, {start_expr}, {_EXCERPT_CHARS}) AS text")
        .distinct()
    )
    sampled = (
        excerpts.orderBy(F.xxhash64("text"), "text")
        .limit(n_examples)
        .toArrow()["text"]
        .to_pylist()
    )
    # Drop the first and last words: they may be truncated, and a partial address would be mislabelled as non-PII.
    trimmed = [" ".join(excerpt.split(" ")[1:-1]) for excerpt in sampled] or [""]
    rng = random.Random(seed)
    return [
        inject_synthetic_values(trimmed[i % len(trimmed)], rng)
        for i in range(n_examples)
    ]
