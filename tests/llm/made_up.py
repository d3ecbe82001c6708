"""Synthetic documents, vectors and conversations for tests."""

import math
import random

import pyarrow as pa
from pyspark.sql import functions as F

# Names that collide with the operators' output or intermediate columns.
CLASHING_COLUMNS = (
    "key",
    "label",
    "size",
    "row",
    "id",
    "part",
    "start",
    "origin",
    "_range",
    "_salt",
    "with.dot",
    "score",
    "ids",
    "items",
    "removed",
    "secrets",
    "component_id",
    "lang_pred",
    "verdict",
)


def random_text(seed, words, alphabet="abcdefghijklmnopqrstuvwxyzé"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(words)
    )


def replace_random_words(text, seed, num_edits):
    """Return ``text`` after ``num_edits`` random word replacements."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def make_templated_texts(count, words=200):
    """Generate texts that differ only in every eighth word, which has four variants."""
    rng = random.Random(0)
    template = random_text(0, words).split(" ")
    return [
        " ".join(
            f"{word}{rng.randrange(4)}" if i % 8 == 4 else word
            for i, word in enumerate(template)
        )
        for _ in range(count)
    ]


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, random_text(4, 60)),
    (4, random_text(4, 60)),
    (5, random_text(5, 60)),
    (5, random_text(6, 60)),
    (None, random_text(5, 60)),
    (None, random_text(7, 60)),
    (None, None),
    (-(2**62), "語 🙂\x00 İß\u00a0x"),
    (2**62, random_text(8, 200_000)),
    (9, "a" * 100_000),
    (10, "12 34 ... !!"),
]


INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [None, 1.0],
    [math.nan, 1.0],
    [math.inf, 1.0],
    [-math.inf, 1.0],
]


def make_embeddings_df(spark, rows):
    """Build a three-partition DataFrame of ``vec_id``, ``embedding`` and ``kind``, plus ``CLASHING_COLUMNS``."""
    return _make_df_with_clashing_columns(
        spark,
        rows,
        {"vec_id": "int64", "embedding": pa.list_(pa.float64()), "kind": "string"},
    )


def make_conversations_df(spark, rows):
    """Build a three-partition DataFrame of ``conv_id``, ``turn``, ``role`` and ``text``, plus ``CLASHING_COLUMNS``."""
    return _make_df_with_clashing_columns(
        spark,
        rows,
        {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"},
    )


def documents(spark, rows):
    """Build a three-partition DataFrame of ``doc_id`` and ``text``, plus ``CLASHING_COLUMNS``."""
    return _make_df_with_clashing_columns(
        spark, rows, {"doc_id": "int64", "text": "string"}
    )


def _make_df_with_clashing_columns(spark, rows, column_types):
    schema = pa.schema(column_types)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("mine")))
    )


def assert_keeps_other_columns(result_df, *added_cols):
    passthrough_cols = [name for name in CLASHING_COLUMNS if name not in added_cols]
    assert sorted(result_df.columns) == sorted(
        {"doc_id", "text", *passthrough_cols, *added_cols}
    )
    assert all(
        result_df.schema[name].dataType.simpleString() == "string"
        for name in passthrough_cols
    )
