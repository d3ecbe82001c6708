"""Tests for Spark strings that contain invalid UTF-8. The corrupted texts and the credential are synthetic."""

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.passage_dedup import remove_repeated_passages
from tests.llm import made_up

PASSAGE = (
    made_up.random_text(1, 12).encode() + b"\xff " + made_up.random_text(2, 12).encode()
)
TEXTS = [
    b"token = Zq81xW7k \xc3 x",
    b"\xa9 ab x\xc3",
    b"x://\xe8\xaa.example.org/es/\xff",
    PASSAGE,
    PASSAGE,
]
TEXT_JOBS = {name for name in queries.JOBS if "embedding" not in name}


def write_tables(spark, data_dir, texts):
    columns = (
        "id AS doc_id",
        "id AS item_id",
        "id AS page_id",
        "string(data) AS text",
        "string(data) AS url",
    )
    columns += "id AS conv_id", "0 AS turn", "string(data) AS role"
    df = spark.createDataFrame(list(enumerate(texts)), "id long, data binary").coalesce(
        1
    )
    for name in ("documents", "benchmark", "pages", "labels", "conversations"):
        df.selectExpr(*columns, "'xx' AS lang", "id % 2 AS quality").write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    repaired_texts = [text.decode(errors="replace").encode() for text in TEXTS]
    return [
        write_tables(spark, tmp_path_factory.mktemp("corpus"), texts)
        for texts in (TEXTS, repaired_texts)
    ]


@pytest.mark.parametrize("name", sorted(TEXT_JOBS - {"repeated_passages"}))
def test_invalid_utf8_is_treated_as_replacement_characters(spark, folders, name):
    corrupted_rows, repaired_rows = (
        sorted(queries.JOBS[name](spark, data_dir).collect()) for data_dir in folders
    )
    assert corrupted_rows == repaired_rows and len(corrupted_rows) == len(TEXTS)


def test_passage_dedup_operates_on_raw_bytes(spark, folders):
    result_df = remove_repeated_passages(
        queries.read_documents(spark, folders[0])
    ).select("doc_id", "kept")
    assert [bytes(row.kept) for row in sorted(result_df.collect())] == [
        *TEXTS[:-1],
        b"",
    ]
