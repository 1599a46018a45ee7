import random

import pytest

#: Invented private data and filler, made up for these tests.
PASSAGE = " ".join(f"shared{k}" for k in range(45))
COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, bits int, digest string, n int, spans string"


@pytest.fixture(scope="session")
def odd_rows():
    """Small texts with copies, near copies, shared passages, nulls, blanks, one very long text and a repeated row."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 160))) for _ in range(60)]
    texts += [texts[3].upper(), texts[3], texts[4] + " end", PASSAGE, f"{texts[5]} {PASSAGE}\n{texts[6]}", f"{PASSAGE} {PASSAGE}",
              None, "", " \t\n", "a", "ab" * 150, "é" * 120, "x y z " * 40, " ".join(rng.choices(words, k=30_000))]
    return [(7 * k % 1009, text) for k, text in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The rows with further columns whose names the operators use themselves."""
    rows = [(i, t, [None, "en", "fr"][i % 3], [None, "s1", "s2", "s3"][i % 4], None, 1, "d", 2, "s") for i, t in odd_rows]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def awkward_docs(spark):
    """A null id, a repeated row, and one id with two texts."""
    rows = [(None, PASSAGE), (1, PASSAGE), (1, PASSAGE), (2, "one text"), (2, "another text"), (3, None)]
    return spark.createDataFrame([(*r, "en", "s", 1, 1, "d", 2, "s") for r in rows], COLUMNS)
