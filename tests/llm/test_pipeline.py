import pytest

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.llm.secret_scan import MASK
from tests.llm import made_up, test_decontamination, test_jaccard_join, test_secret_scan


def run_pipeline_stages(spark, docs, sample_dir, out_dir):
    """Run each stage on the previous stage's written output and return the rows after each stage."""
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sample_dir).write.parquet(str(out_dir / name))
        output_df = spark.read.parquet(str(out_dir / name))
        assert output_df.dtypes == docs.dtypes or stage is corpus_pipeline.encode_pieces
        docs = output_df
        results.append(docs.collect())
    return results


def test_each_stage_processes_previous_stage_output(
    spark, sample_dir, sample_rows, tmp_path
):
    docs = queries.read_documents(spark, sample_dir)
    identified, deduplicated, decontaminated, masked, encoded = run_pipeline_stages(
        spark, docs, sample_dir, tmp_path
    )
    assert len(identified) >= 0.99 * len(sample_rows("documents"))

    groups = test_jaccard_join.brute_force_groups(
        [(row.doc_id, row.text) for row in identified]
    )
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {component_id for _, _, component_id in groups}
    )

    benchmark_items = [
        (row["item_id"], row["text"]) for row in sample_rows("benchmark")
    ]
    contamination = test_decontamination.brute_force_contamination(
        [(row.doc_id, row.text) for row in deduplicated], benchmark_items
    )
    assert sorted(row.doc_id for row in decontaminated) == sorted(
        doc_id for doc_id, _, hit, _ in contamination if not hit
    )

    changed_rows = set(masked) - set(decontaminated)
    assert {row.doc_id for row in changed_rows} == {
        row.doc_id
        for row in decontaminated
        if test_secret_scan.find_baseline_spans(row.text)
    }
    assert changed_rows and all(
        MASK in row.text and row.n_chars == len(row.text) for row in changed_rows
    )
    assert not any(test_secret_scan.find_baseline_spans(row.text) for row in encoded)
    assert (
        len(encoded)
        == len(masked)
        == len(decontaminated)
        < len(deduplicated)
        < len(identified)
    )
    assert all(row.round_trip for row in encoded)


def test_edge_case_rows(spark, odd_docs, sample_dir, tmp_path):
    docs = odd_docs.selectExpr(
        "*", "if(doc_id > 4, 'xx', NULL) AS lang", "bigint(NULL) AS n_chars"
    )
    docs = docs.selectExpr("*", "'mine' AS n_tokens", "'mine' AS round_trip")
    results = run_pipeline_stages(spark, docs, sample_dir, tmp_path)
    assert list(map(len, results)) == [9, 7, 7, 7, 7]
    assert all(
        row[name] == "mine" for row in results[-2] for name in made_up.CLASHING_COLUMNS
    )
    assert all(
        (row.n_tokens, row.round_trip, row.key) == (len(row.ids), True, "mine")
        for row in results[-1]
    )


def test_each_stage_processes_very_long_text_without_truncation(
    spark, sample_dir, sample_rows, tmp_path
):
    # The password is a dummy value for this test.
    benchmark_text = sample_rows("benchmark")[0]["text"]
    long_texts = [made_up.random_text(seed, 2000) * 220 for seed in range(3)]
    texts = [
        "1 " * 1_200_000 + "word",
        f"{long_texts[0]} {benchmark_text}",
        f"{long_texts[1]} pwd = 'Zq8!xW7k'",
        long_texts[2],
        f"{long_texts[2]} more",
    ]
    docs = made_up.documents(
        spark,
        list(enumerate([*texts, f"{long_texts[2]} {made_up.random_text(9, 2000)}"])),
    )
    results = run_pipeline_stages(
        spark, docs.selectExpr("*", "'xx' AS lang"), sample_dir, tmp_path
    )
    ids_by_stage = [sorted(row.doc_id for row in rows) for rows in results]
    assert ids_by_stage == [[0, 1, 2, 3, 4, 5], [0, 1, 2, 3, 5], *[[0, 2, 3, 5]] * 3]
    assert all(
        row.round_trip and row.text.endswith(f"'{MASK}'") == (row.doc_id == 2)
        for row in results[-1]
    )


def test_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "benchmark"):
        queries.read_table(spark, sample_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == [] and "ids" in result.columns


def test_failed_run_resumes_unless_input_changed(spark, tmp_path, monkeypatch):
    source_dir = tmp_path / "source"
    out_dir = str(tmp_path / "out")
    stage_calls = []

    def make_filter_stage(excluded_id):
        def stage(spark, docs, sf_dir):
            stage_calls.append(excluded_id)
            if stage_calls == [1, 2]:
                return docs.selectExpr(
                    "bigint(raise_error('stopped on purpose')) AS doc_id"
                )
            return docs.filter(f"doc_id <> {excluded_id}")

        return stage

    def append_rows(table_name, start, end):
        spark.range(start, end).toDF("doc_id").write.parquet(
            str(source_dir / f"{table_name}.parquet"), mode="append"
        )

    def run_and_collect_ids():
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run(spark, str(source_dir), out_dir).collect()
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_filter_stage(1)), ("second", make_filter_stage(2))],
    )
    append_rows("documents", 0, 4)
    append_rows("benchmark", 0, 1)
    with pytest.raises(Exception, match="on purpose"):
        run_and_collect_ids()
    assert run_and_collect_ids() == run_and_collect_ids() == [0, 3] and stage_calls == [
        1,
        2,
        2,
    ]
    append_rows("documents", 4, 5)
    assert run_and_collect_ids() == [0, 3, 4] and stage_calls == [1, 2, 2, 1, 2]
