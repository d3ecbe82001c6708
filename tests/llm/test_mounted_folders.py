"""Tests for files that tasks write directly to a directory resolved through a Hadoop ViewFs mount table."""

import uuid

import pytest

from tallyhouse.llm import url_filter
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tests.llm import made_up
from tests.llm.test_token_files import TOKENIZER_FILE, expected_ids
from tests.llm.test_url_filter import RULES_SCHEMA, parametrize_storage_location


@pytest.fixture
def mounted(spark, tmp_path):
    mount_table = f"cluster{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data"


def test_token_files(spark, mounted, tmp_path):
    texts = [made_up.random_text(seed, 30) for seed in range(3)]
    write_token_files(
        made_up.documents(spark, enumerate(texts)), f"{mounted}/tokens", TOKENIZER_FILE
    )
    stored_rows = sorted(read_token_files(spark, f"{mounted}/tokens").collect())
    assert [row.ids for row in stored_rows] == expected_ids(texts) and list(
        tmp_path.glob("tokens/*.bin")
    )


@parametrize_storage_location
def test_url_index(spark, mounted, tmp_path, monkeypatch, executor_bytes):
    monkeypatch.setattr(url_filter, "fresh_dir", lambda _, label: f"{mounted}/{label}")
    rules = spark.createDataFrame([("a.test", "/", "block")], RULES_SCHEMA)
    index = url_filter.build_url_index(rules, executor_bytes=executor_bytes)
    urls = made_up.documents(spark, [(1, "http://a.test/x"), (2, "http://b.test/x")])
    classified_df = url_filter.classify_urls(urls, index, "text").select(
        "doc_id", "verdict"
    )
    assert sorted(classified_df.collect()) == [(1, "block"), (2, "allow")] and list(
        tmp_path.glob("url-index/*.arrow")
    )
