import random
import re

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.url_filter import build_url_index, classify_urls
from tests.compare import assert_same_rows
from tests.llm import made_up

RULES_SCHEMA = "host string, path string, verdict string"

parametrize_storage_location = pytest.mark.parametrize(
    "executor_bytes", [1 << 30, -1], ids=["on executors", "in shared folder"]
)


def brute_force_verdict(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for rule_host, path_prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    _, _, verdict, rule = max(matching_rules, default=(0, 0, "allow", None))
    return host, path, rule, verdict


def test_sample_matches_brute_force(spark, sample_dir, sample_rows):
    expected = [
        (row["page_id"], *brute_force_verdict(row["url"], queries.URL_RULES))
        for row in sample_rows("pages")
    ]
    assert_same_rows(queries.url_verdicts(spark, sample_dir).collect(), expected)


@parametrize_storage_location
@pytest.mark.parametrize("digest_bits", [64, 3])
def test_edge_case_urls_and_hash_collisions(spark, digest_bits, executor_bytes):
    rng = random.Random(0)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/a", "/b", "/", "/éa"], k=rng.randint(0, 3)))

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(200)
    ]
    urls = [
        "https://" + "".join(random_host_and_path()) + rng.choice(["", "?a=/b", "#/a"])
        for _ in range(500)
    ]
    urls += [
        None,
        "",
        "a/a",
        "://",
        "x://A.B/A",
        "x://É/",
        "x://a:80/a",
        "x://a?y://b/",
    ]
    urls.append("x://" + "a." * 200_000 + "b/\n")
    index = build_url_index(
        spark.createDataFrame(rules, RULES_SCHEMA), 4000, digest_bits, executor_bytes
    )
    result = classify_urls(
        made_up.documents(spark, [(None, url) for url in urls * 2]), index, "text"
    )
    made_up.assert_keeps_other_columns(result, "host", "path", "rule", "verdict")
    assert len(index.names) > 1
    assert index.is_on_executors == (executor_bytes > 0)
    expected = [(url, *brute_force_verdict(url, rules)) for url in urls * 2]
    assert_same_rows(
        result.select("text", "host", "path", "rule", "verdict").collect(), expected
    )


def test_skewed_urls_and_hosts_with_large_index(large_data_spark):
    rules = [("hot.test", f"/{i}", ["allow", "block"][i % 2]) for i in range(300)]
    urls = ["https://www.hot.test/17"] * 3000 + [
        f"https://hot.test/{i}" for i in range(3000)
    ]
    urls += [f"https://{i}.test/1" for i in range(3000)]
    index = build_url_index(
        large_data_spark.createDataFrame(rules, RULES_SCHEMA),
        file_bytes=4000,
        executor_bytes=8000,
    )
    result = classify_urls(
        made_up.documents(large_data_spark, enumerate(urls)), index, "text"
    )
    made_up.assert_keeps_other_columns(result, "host", "path", "rule", "verdict")
    assert not index.is_on_executors
    expected = [
        (doc_id, *brute_force_verdict(url, rules)) for doc_id, url in enumerate(urls)
    ]
    assert_same_rows(
        result.select("doc_id", "host", "path", "rule", "verdict").collect(), expected
    )


@parametrize_storage_location
def test_nulls_in_rules_and_empty_tables(spark, no_docs, executor_bytes):
    urls_df = made_up.documents(spark, [(1, "http://a.test/x"), (2, "http://b.test/x")])
    rules = [("A.test", None, "allow"), (None, "/", "allow"), ("b.test", "/", None)]
    index = build_url_index(
        spark.createDataFrame(rules, RULES_SCHEMA), executor_bytes=executor_bytes
    )
    classified_df = classify_urls(urls_df, index, "text", default="block").select(
        "doc_id", "rule", "verdict"
    )
    assert_same_rows(
        classified_df.collect(), [(1, "a.test", "allow"), (2, None, "block")]
    )
    assert classify_urls(no_docs, index, "text").collect() == []
    empty_index = build_url_index(
        spark.createDataFrame([], RULES_SCHEMA), executor_bytes=executor_bytes
    )
    assert {
        row.verdict for row in classify_urls(urls_df, empty_index, "text").collect()
    } == {"allow"}


@pytest.mark.parametrize(
    "rule", [("a", "/", "deny"), ("a/b", "", "block"), ("a", "b", "block")]
)
def test_rejects_invalid_rules(spark, rule):
    with pytest.raises(ValueError):
        build_url_index(spark.createDataFrame([rule], RULES_SCHEMA))
