import random

import pytest

SCHEMA = "doc_id long, text string, digest string, print string, row string, shingle string, component string, keep_id string"


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up texts: empty, NULL, very long, repeated, nearly alike and mixed in case."""
    make = random.Random(5)
    lexicon = ["".join(make.choices("abcdefghij", k=make.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(make.choices(lexicon, k=make.randint(1, 300))) for _ in range(60)]
    long = " ".join(make.choices(lexicon, k=60_000))
    near = [texts[3] + " " + lexicon[i] for i in range(12)] + [long + " end", long]
    copies = [texts[0]] * 5 + [texts[1].upper(), texts[1].title(), "ÉTÉ a", "été a", "École", "", None, "  \n ", "x", "X", "two words"]
    rows = list(enumerate(texts + near + copies))
    return rows + [rows[7], rows[0], (None, texts[0]), (None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The same with columns that share names with those the operators make."""
    return spark.createDataFrame([(i, t, *["?"] * 6) for i, t in odd_rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
