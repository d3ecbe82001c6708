import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse import cli
from tallyhouse.llm import queries
from tests.compare import assert_matches_sql
from tests.llm import made_up

JOBS_WITH_SQL = [
    name for name in queries.JOBS if hasattr(queries, f"{name.upper()}_SQL")
]


@pytest.fixture(scope="module")
def odd_corpus_dir(tmp_path_factory):
    """Write synthetic tables with edge-case texts, a chain of successively edited copies, and short benchmark items."""
    edit_chain = [made_up.random_text(1, 100)]
    for seed in range(8):
        edit_chain.append(made_up.replace_random_words(edit_chain[-1], seed, 2))
    texts = [
        *(text for _, text in made_up.EDGE_CASE_ROWS if len(text or "") < 10**6),
        *edit_chain,
        "One TWO",
        "one\ttwo",
    ]
    benchmark_texts = [
        None,
        "",
        "two",
        "ONE, two!",
        edit_chain[0][:200],
        edit_chain[0][:200],
        edit_chain[-1][300:],
    ]
    urls = [
        None,
        "",
        "example.org/es/",
        "x://EXAMPLE.org/en/12?a#b",
        "x://a.example.org/ES/",
        "x://org",
        "x://com/de/",
    ]
    vectors = [
        *made_up.INVALID_VECTORS,
        [1.0, 0.0],
        [3.0, 1.0],
        [3.0, 2.0],
        [3.0, 2.0, 0.0],
        *[[0.0, 1.0]] * 4,
    ]
    labels = [1] * (len(vectors) - 2) + [2, None]
    turns = [
        (1, None, None, "é"),
        (1, 0, "user", None),
        (2, 5, "", "é"),
        (2, 9, "user", ""),
    ]
    turns += [(3, 0, "", "é"), (4, 0, "é", "")]
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "benchmark": {
            "item_id": range(5, 5 + len(benchmark_texts)),
            "text": benchmark_texts,
        },
        "pages": {"page_id": range(len(urls)), "url": urls},
        "embeddings": {
            "vec_id": range(len(vectors)),
            "embedding": vectors,
            "label": labels,
        },
        "conversations": dict(zip(["conv_id", "turn", "role", "text"], zip(*turns))),
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_sample_matches_reference_sql(spark, sample_dir, name):
    assert_matches_sql(
        queries.JOBS[name](spark, sample_dir),
        sample_dir,
        getattr(queries, f"{name.upper()}_SQL"),
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_edge_case_tables_match_reference_sql(large_data_spark, odd_corpus_dir, name):
    result = queries.JOBS[name](large_data_spark, odd_corpus_dir)
    assert_matches_sql(result, odd_corpus_dir, getattr(queries, f"{name.upper()}_SQL"))


def test_cli_runs_corpus_job(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            ["embedding_neighbours", sample_dir, "--k", "3", "--save", output_path],
            queries.JOBS,
        )
        == 0
    )
    assert {row.rank for row in spark.read.parquet(output_path).collect()} == {1, 2, 3}
    assert set(queries.JOBS) <= set(
        cli.build_parser(queries.JOBS).format_help().split()
    )
