from __future__ import annotations

import os
from pathlib import Path

import pytest

# Spark's Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH")]))

PROSE = "the quick brown fox jumps over a lazy dog while seven wizards brew their evening tea beside the old stone bridge"
LONG = " ".join(f"word{i % 977}x{i}" for i in range(60_000))
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, shard string, n_words string"


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up rows: nulls, blanks, one very long text, repeats and ties."""
    near = PROSE + " and " + " ".join(f"n{i}" for i in range(60))
    rows = [(1, None), (2, ""), (3, " \n\t\n"), (None, PROSE), (5, LONG), (6, near), (6, near), (7, near + " end"), (8, near.upper()), (9, "ünï cödé Ünï"), (10, "two words")]
    return rows + [(100 + i, f"Shared line here\n own {i} text of its own kind {i * i}\n\nshared LINE here ") for i in range(12)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, None if i == 1 else "host", None, "x", "y", None) for i, t in texts], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
