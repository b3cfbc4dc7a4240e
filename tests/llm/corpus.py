"""Builders for small test corpora and reference implementations of the operators. All texts are synthetic."""

import itertools
import random
import re
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for their own intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "row",
    "node",
    "root",
    "bucket",
    "words",
    "count",
    "size",
    "slot",
    "kept",
    "lines",
    "first",
    "a.b",
]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, n_words: int, seed: int) -> str:
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), n_words):
        tokens[index] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def table(spark: SparkSession, rows: Sequence, id_column: str = "doc_id") -> DataFrame:
    """Create a two-partition DataFrame from `(id, text)` pairs or plain texts, which use their index as the id."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    ids = pa.array([pair[0] for pair in pairs], pa.int64())
    texts = pa.array([pair[1] for pair in pairs], pa.string())
    return spark.createDataFrame(pa.table({id_column: ids, "text": texts})).repartition(
        2
    )


def add_conflicting_columns(documents_df: DataFrame) -> DataFrame:
    return documents_df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def brute_force_component_labels(items: Sequence, has_edge: Callable) -> list[int]:
    """Label each item with the lowest index in its connected component by comparing all pairs."""
    labels = list(range(len(items)))
    for i, j in itertools.combinations(range(len(items)), 2):
        if labels[i] != labels[j] and has_edge(items[i], items[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels
