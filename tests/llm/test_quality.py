import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import _words, quality, queries
from tests.compare import assert_same_rows
from tests.llm import made_up


def make_labelled_examples(spark, seeds):
    """Build examples with synthetic prose as the positive class and a single repeated word as the negative class."""
    rows = [
        (
            (made_up.random_text(seed, 50), 1)
            if seed % 3
            else (f"{made_up.random_text(seed, 1)} " * 50, 0)
        )
        for seed in seeds
    ]
    return spark.createDataFrame(rows, "text string, label int")


def test_held_out_accuracy(spark, sample_dir, sample_rows):
    true_labels = {row["doc_id"]: row["quality"] for row in sample_rows("labels")}
    results = queries.quality_scores(spark, sample_dir).collect()
    assert len(results) == len(sample_rows("documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in results
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in results
    )
    is_correct = [
        row.predicted == true_labels[row.doc_id]
        for row in results
        if row.held_out and row.doc_id in true_labels
    ]
    assert np.mean(is_correct) >= 0.93


def test_sharded_training_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(quality, "SHARD_BYTES", 50_000)
    weights = quality.fit_classifier(make_labelled_examples(spark, range(300)))
    assert np.allclose(
        weights,
        quality.fit_classifier(
            make_labelled_examples(spark, range(299, -1, -1)).repartition(5)
        ),
    )
    held_out = quality.score_texts(
        make_labelled_examples(spark, range(1000, 1100)), weights
    ).collect()
    assert all((row.score >= 0.5) == row.label for row in held_out)


def test_weights_match_reference_ftrl(spark):
    settings = quality.FtrlSettings(epochs=2, passes=3)
    train_df = make_labelled_examples(spark, range(30))
    rows = train_df.orderBy(F.xxhash64("text", F.expr("label <> 0"))).collect()
    vectors = [
        quality._extract_features(pa.array([row.text]))[0].tolist() for row in rows
    ]
    z = defaultdict(float)
    grad_sq_sums = defaultdict(float)

    def compute_weight(index):
        if abs(z[index]) <= settings.l1:
            return 0.0
        denominator = (
            settings.beta + math.sqrt(grad_sq_sums[index])
        ) / settings.alpha + settings.l2
        return (math.copysign(settings.l1, z[index]) - z[index]) / denominator

    for epoch in range(settings.epochs):
        rng = np.random.default_rng(epoch)
        for example in np.concatenate(
            [rng.permutation(len(rows)) for _ in range(settings.passes)]
        ):
            error = (
                1
                / (
                    1
                    + math.exp(
                        -sum(compute_weight(i) * value for i, value in vectors[example])
                    )
                )
                - rows[example].label
            )
            for index, value in vectors[example]:
                sigma = (
                    math.sqrt(grad_sq_sums[index] + (error * value) ** 2)
                    - math.sqrt(grad_sq_sums[index])
                ) / settings.alpha
                z[index] += error * value - sigma * compute_weight(index)
                grad_sq_sums[index] += (error * value) ** 2
    weights = quality.fit_classifier(train_df, settings=settings)
    expected = {index: compute_weight(index) for index in z if compute_weight(index)}
    assert {
        index: weights[index] for index in np.flatnonzero(weights)
    } == pytest.approx(expected)


def test_held_out_labels_and_other_columns_do_not_affect_scores(
    spark, sample_dir, tmp_path
):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    docs.withColumns({"lang": F.lit("xx"), "source": F.lit("other")}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_same_rows(
        *(
            queries.quality_scores(spark, data_dir).collect()
            for data_dir in (sample_dir, str(tmp_path))
        )
    )


def test_chunking_long_text_preserves_features(monkeypatch):
    text = pa.array(
        [made_up.random_text(1, 900, "aA.\n") + " again" * 40 + "x" * 500 + "!"]
    )
    expected = quality._extract_features(text)[0].tolist()
    monkeypatch.setattr(_words, "PIECE_BYTES", 50)
    assert quality._extract_features(text)[0].tolist() == expected


def test_examples_are_bounded_and_distinct(spark):
    docs = made_up.documents(
        spark, [(i % 50, f"text {i % 50}") for i in range(100)] + [(None, "x")]
    )
    labels = spark.createDataFrame(
        [(i % 40, 1) for i in range(80)] + [(None, 1), (45, None)],
        "doc_id long, good int",
    )
    assert quality.labelled_examples(docs, labels, "good").count() == 40
    assert quality.labelled_examples(docs, labels, "good", max_examples=7).count() == 7


def test_edge_case_rows(odd_docs):
    weights = quality.fit_classifier(odd_docs.selectExpr("text", "doc_id % 2 AS label"))
    result = quality.score_texts(odd_docs, weights)
    made_up.assert_keeps_other_columns(result, "score")
    scores = [(row.text or "", row.score) for row in result.collect()]
    assert len(scores) == len(made_up.EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert len(set(scores)) == len(dict(scores))


def test_empty_tables(odd_docs, no_docs):
    weights = quality.fit_classifier(no_docs, label_col="doc_id")
    assert {row.score for row in quality.score_texts(odd_docs, weights).collect()} == {
        0.5
    }
    assert quality.score_texts(no_docs, weights).collect() == []
