from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import DataQualityError
from tallyhouse.llm import language, queries
from tallyhouse.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.compare import assert_same_rows
from tests.llm import made_up

ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "αβγδεζηθ"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, made_up.random_text(seed, 300, letters))
        for lang, letters in ALPHABETS.items()
        for seed in range(20)
    ]
    rows += [(None, "abc"), ("dd", None), ("ee", "123")]
    return fit_language_model(spark.createDataFrame(rows, "lang string, text string"))


def test_held_out_accuracy(spark, sample_dir, sample_rows):
    true_labels = {row["doc_id"]: row["lang"] for row in sample_rows("documents")}
    results = queries.document_languages(spark, sample_dir).collect()
    held_out = [row for row in results if row.held_out]
    assert len(results) == len(true_labels) and all(
        0 <= row.score <= 1 for row in results
    )
    assert (
        sum(row.lang_pred == true_labels[row.doc_id] for row in held_out)
        >= 0.97 * len(held_out)
        > 0
    )


def test_detects_languages_and_proportions_in_multilingual_text(spark, model):
    mixtures = [
        {"aa": 400},
        {"aa": 300, "bb": 100},
        {"bb": 300, "aa": 100, "cc": 100},
        {"cc": 400},
    ]
    segments = [
        {
            lang: made_up.random_text(99, n_words, ALPHABETS[lang])
            for lang, n_words in mixture.items()
        }
        for mixture in mixtures
    ]
    docs = made_up.documents(
        spark,
        [(doc_id, " ".join(texts.values())) for doc_id, texts in enumerate(segments)],
    )
    for row in identify_languages(docs, model).collect():
        expected = {
            lang: len(text.encode()) / len(row.text.encode())
            for lang, text in segments[row.doc_id].items()
        }
        assert dict(row.languages) == pytest.approx(expected, abs=0.03)
        assert (row.lang_pred, row.score) == (
            row.languages[0].lang,
            pytest.approx(max(expected.values()), abs=0.03),
        )
    assert all(
        len(row.languages) == 1
        for row in identify_languages(docs, model, penalty=1e6).collect()
    )


def test_languages_and_proportions_match_brute_force_em(spark, model):
    rng = np.random.default_rng(0)
    texts = [
        "a "
        + " ".join(
            made_up.random_text(seed, rng.choice([0, 2, 8, 90]), letters)
            for letters in ALPHABETS.values()
        )
        for seed in range(60)
    ]
    for row in identify_languages(
        made_up.documents(spark, list(enumerate(texts))), model
    ).collect():
        spans = language._Spans.of(pa.array([row.text]), model)
        fits = []
        for subset in (
            list(indices)
            for size in (1, 2, 3)
            for indices in combinations(range(3), size)
        ):
            likelihoods, weights = spans.likelihoods[subset].T, np.ones(len(subset))
            for _ in range(200):
                weights = (
                    likelihoods * weights / (likelihoods @ weights)[:, None]
                ).mean(axis=0)
            penalised_score = np.log(likelihoods @ weights).sum() - len(
                subset
            ) * np.log(float(spans.lengths.sum()))
            fits.append(
                (
                    penalised_score,
                    [
                        (model.languages[i], weight)
                        for i, weight in zip(subset, weights)
                    ],
                )
            )
        assert dict(row.languages) == pytest.approx(dict(max(fits)[1]), abs=0.005)


def test_held_out_labels_and_sources_do_not_affect_predictions(
    spark, sample_dir, tmp_path
):
    overrides = {
        "lang": F.when(queries.is_held_out(), "xx").otherwise(F.col("lang")),
        "source": F.lit("other"),
    }
    modified_df = queries.read_table(spark, sample_dir, "documents").withColumns(
        overrides
    )
    modified_df.write.parquet(f"{tmp_path}/documents.parquet")
    results = (
        queries.document_languages(spark, data_dir).drop("languages")
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert_same_rows(*(result.collect() for result in results))


def test_fits_three_hundred_languages(spark):
    alphabets = {
        f"l{i}": [chr(0x4E00 + 4 * i + offset) for offset in range(4)]
        for i in range(300)
    }
    splits = (
        [
            (lang, made_up.random_text(seed, 40, letters))
            for lang, letters in alphabets.items()
        ]
        for seed in (1, 2)
    )
    train_df, test_df = (
        spark.createDataFrame(rows, ["lang", "text"]) for rows in splits
    )
    assert (
        identify_languages(test_df, fit_language_model(train_df))
        .filter("lang_pred = lang")
        .count()
        == 300
    )
    with pytest.raises(DataQualityError, match="would take"):
        fit_language_model(train_df, max_model_bytes=1000)


def test_chunking_long_text_preserves_spans(model, monkeypatch):
    text = made_up.random_text(1, 400, "abAȺΓ語 1") + " " * 300 + "end."
    expected = language._Spans.of(pa.array([text, text]), model).of_texts(
        np.array([True, False])
    )
    monkeypatch.setattr(language, "_PIECE_BYTES", 70)
    assert all(
        map(
            np.array_equal,
            vars(language._Spans.of(pa.array([text]), model)).values(),
            vars(expected).values(),
        )
    )


def test_edge_case_rows(odd_docs, model):
    result = identify_languages(odd_docs, model)
    made_up.assert_keeps_other_columns(result, "languages", "lang_pred", "score")
    rows = result.collect()
    assert model.languages == tuple(ALPHABETS) and len(rows) == len(
        made_up.EDGE_CASE_ROWS
    )
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ALPHABETS and 0 < row.score <= 1
        else:
            assert (row.languages, row.lang_pred, row.score) == ([], "und", 0)


def test_drops_texts_without_a_dominant_language(spark, model):
    multilingual_text = " ".join(
        made_up.random_text(1, 100 if lang == "cc" else 180, letters)
        for lang, letters in ALPHABETS.items()
    )
    docs = made_up.documents(
        spark,
        [
            (1, made_up.random_text(1, 5, ALPHABETS["aa"])),
            (2, multilingual_text),
            (3, "42"),
            (4, None),
        ],
    )
    assert (
        drop_unidentified(docs, model).collect() == docs.filter("doc_id = 1").collect()
    )


def test_empty_tables(odd_docs, no_docs, model):
    untrained_model = fit_language_model(no_docs, label_col="label")
    assert identify_languages(no_docs, model).collect() == []
    assert {
        row.lang_pred for row in identify_languages(odd_docs, untrained_model).collect()
    } == {"und"}
    assert drop_unidentified(odd_docs, untrained_model).count() == 9
