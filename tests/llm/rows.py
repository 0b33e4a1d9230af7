"""Small tables for the tests.  All words, addresses, numbers and insults here are made up."""

import random

WORDS = [a + b for a in "ba ko lu mi ne po ra su ti vo".split() for b in "dan fel gor hin jas kem lop mur nil pex".split()]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, texts, source="a"):
    """Documents numbered from 0, with an extra column and nulls."""
    rows = [(i, t, None, source, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id string")
