import os

import pytest


@pytest.fixture()
def word_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture()
def byte_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture()
def words():
    """Made-up texts: ``words(n, seed)`` gives n words that hardly repeat."""
    import random

    def make(n: int, seed: int) -> str:
        r = random.Random(seed)
        return " ".join("".join(r.choice("abcdeghilmnorstuv") for _ in range(r.randint(2, 7))) for _ in range(n))

    return make
