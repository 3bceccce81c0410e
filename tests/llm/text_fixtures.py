import os
import random

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a document table with a clashing extra column from texts numbered from 0."""

    def build(texts):
        rows = [(i, t, "en", "src", len(t or ""), "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, bucket string")

    return build


@pytest.fixture
def prose():
    """Invented sentences from a fixed random source."""
    source = random.Random(11)
    words = [a + b for a in "ba ce di fo gu ha ji ko".split() for b in "ra le mi no tu sa vi po".split()]
    return lambda n: " ".join(source.choice(words) for _ in range(n))


@pytest.fixture(scope="session")
def tokenizer_folder():
    return os.environ["TOKENIZER_DIR"]
