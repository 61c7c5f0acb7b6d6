"""Helpers for building small synthetic corpora to test the corpus operators."""

import random
import re
import string

import pyarrow as pa

_SYLLABLES = [
    "ba",
    "de",
    "ki",
    "lo",
    "mu",
    "na",
    "re",
    "si",
    "to",
    "vu",
    "é",
    "ñu",
    "sch",
    "ung",
]
_COMMON_WORDS = ["the", "of", "and", "to", "in", "is"]
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: object, n_words: int) -> str:
    """Generate deterministic text from synthetic words mixed with a few frequent stop words."""
    rng = random.Random(str(seed))
    rare_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return " ".join(
        rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else word for word in rare_words
    )


def replace_random_words(text: str, seed: object, n_changes: int) -> str:
    """Replace ``n_changes`` randomly chosen words with random strings."""
    words = text.split(" ")
    rng = random.Random(str(seed))
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = "".join(rng.choices("xyzq", k=6))
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_LOWER_CASE))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "É é É 😀 梦\x00\x1c\x85",
    "One\x0bTWO\x0cthree",
    generate_text("long", 6000),
]


def make_documents_df(spark, texts, ids=None):
    """Create a DataFrame of ``doc_id`` and ``text``, coalesced to two partitions."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    ).coalesce(2)


def collect_sorted_by_id(df):
    """Collect the rows and sort them by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row.doc_id)
