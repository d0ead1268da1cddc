import os
import random
from pathlib import Path

import pytest

# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id long, text string, lang string, id long, key string, row string, result string, score double, size int"


def prose(seed: int, words: int) -> str:
    """Made-up text for tests."""
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abdeilmnorstu", k=chance.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up documents: null, empty and blank texts, a very long one, repeated
    rows, and columns named like those that operators use themselves."""
    texts = [None, "", " \n\t ", "?!", "word", "Ünï çode ÉÉ", prose(1, 40_000), prose(2, 120), prose(2, 120), prose(3, 300), prose(3, 300) + " tail"]
    rows = [(k, t, "en" if k % 2 else None, 7, "k", "r", "x", 0.5, 3) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7], rows[0]], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
