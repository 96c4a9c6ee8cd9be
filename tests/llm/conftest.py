import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    """Makes a documents table of texts, with columns whose names operators use inside."""

    def make(texts, first=0):
        rows = [(first + k, t, "en", 1, 2) for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, name long, n long")

    return make


@pytest.fixture(scope="session")
def words():
    """Made-up words, always the same."""
    import random

    rng = random.Random(3)
    return lambda n: " ".join("".join(rng.choice(["ka", "lo", "mi", "ru", "te", "so"]) for _ in range(rng.randint(2, 4))) for _ in range(n))


