"""Shared tokenizer and PII tagger fixtures for the corpus tests."""

import pytest

from tests.llm.corpus import make_documents_df, generate_text
from tillwatch.llm import sentence_pieces, token_counts
from tillwatch.llm.pii.examples import bootstrap_examples
from tillwatch.llm.pii.model import train_tagger
from tillwatch.llm.tables import BYTE_PAIR_FILE, SENTENCE_PIECE_FILE, get_tokenizer_path


@pytest.fixture(scope="session")
def vocabulary():
    return token_counts.load_vocabulary(get_tokenizer_path(BYTE_PAIR_FILE))


@pytest.fixture(scope="session")
def piece_model():
    return sentence_pieces.load_model(get_tokenizer_path(SENTENCE_PIECE_FILE))


@pytest.fixture(scope="session")
def tagger_weights(spark):
    return train_tagger(
        bootstrap_examples(
            make_documents_df(spark, [generate_text(seed, 40) for seed in range(500)])
        )
    )
