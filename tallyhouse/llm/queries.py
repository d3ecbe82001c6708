"""Jobs that apply each operator to the tables in an input directory and return a compact result per row.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` and ``conversations``, each
as ``<name>.parquet``. Tokenizer files are read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
Jobs that can be expressed in DuckDB SQL are followed by an equivalent reference query.
"""

from __future__ import annotations

import os
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    conversation_trie,
    decontamination,
    embedding_dedup,
    jaccard_join,
    language,
    neighbours,
    passage_dedup,
    quality,
    secret_scan,
    sentence_pieces,
    token_files,
    url_filter,
    whitening,
)
from tallyhouse.llm.piece_model import PieceModel
from tallyhouse.session import fresh_dir
from tallyhouse.sources import files

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Default URL rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

_TO_LOWER_CASE = f"'{ascii_uppercase}', '{ascii_lowercase}'"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the input directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents. Text processing is expensive, so repartition if there are fewer partitions than cores."""
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs
        if docs.rdd.getNumPartitions() >= parallelism
        else docs.repartition(parallelism, "doc_id")
    )


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return a predicate for the third of rows held out from training. It is false for a null ``doc_id``."""
    return F.expr("crc32(binary(string(doc_id))) % 3 <=> 1")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule in ``URL_RULES`` that matches its URL."""
    rules = spark.createDataFrame(
        list(URL_RULES), "host string, path string, verdict string"
    )
    classified = url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), url_filter.build_url_index(rules)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules(domain, prefix, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
parts AS (SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS p FROM pages),
urls AS (SELECT page_id, translate(p.host, {_TO_LOWER_CASE}) AS host, p.path AS path FROM parts)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC, length(domain) DESC) = 1
"""


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, and check that they decode to the original text."""
    model = PieceModel.load(tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded = sentence_pieces.encode_pieces(
        read_documents(spark, data_dir), model, verify=True
    )
    return encoded.selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_tokens", "round_trip"
    )


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write bit-packed token files, then read back each document's offset, token count and checksum."""
    path = out_dir or fresh_dir(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, path, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    stored_tokens = token_files.read_token_files(spark, path, as_bytes=True)
    return stored_tokens.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    examples = quality.labelled_examples(
        read_table(spark, data_dir, "documents"), labels, "quality"
    )
    scored = quality.score_texts(
        read_documents(spark, data_dir), quality.fit_classifier(examples)
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by a benchmark 10-gram and the benchmark items matched."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.mark_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


_WORDS = rf"regexp_extract_all(translate(coalesce(text, ''), {_TO_LOWER_CASE}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (SELECT item_id::VARCHAR AS item, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item, size, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS content
    FROM items WHERE size > 0
),
texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
stretches AS (
    SELECT doc_id, unnest(range(len(words) - size + 1)) AS start,
        unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS content
    FROM texts JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
),
hits AS (SELECT doc_id, item, unnest(range(start, start + size)) AS word FROM stretches JOIN windows USING (content)),
found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages of 100 bytes or more, and summarise each document's removed and kept text."""
    return passage_dedup.remove_repeated_passages(
        read_documents(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the secrets in each document, and list their full match spans ordered by start offset, then kind."""
    kinds = ", ".join(map(repr, [*secret_scan.BASE_KINDS, secret_scan.LITERAL]))
    kind_rank = f"array_position(array({kinds}), one.kind)"
    match_struct = f"named_struct('start', one.match_start, 'place', {kind_rank}, 'end', one.end, 'kind', one.kind)"

    def format_spans(secrets_expr: str) -> str:
        matches = f"sort_array(transform({secrets_expr}, one -> {match_struct}))"
        return f"array_join(transform({matches}, one -> concat_ws(':', one.kind, one.start, one.end)), ',')"

    base_secrets = f"filter(secrets, one -> one.kind <> '{secret_scan.LITERAL}')"
    return secret_scan.find_secrets(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, one -> one.kind = '{kind}'))) AS n_{kind}"
            for kind in secret_scan.BASE_KINDS
        ),
        f"sha2({format_spans(base_secrets)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages with a model trained on the documents that are not held out."""
    docs = read_documents(spark, data_dir)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "languages"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more."""
    groups = jaccard_join.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id")


NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_TO_LOWER_CASE}), '[^\x20\x09-\x0D]+') AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sharing AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM sharing JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.size + b.size - shared)
),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT other, origin FROM reached JOIN links ON one = doc_id WHERE origin < other
)
SELECT doc_id, size AS n_shingles, min(origin) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 20, k: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    top_k = neighbours.nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k
    )
    return top_k.selectExpr(
        "bigint(query_id) AS query_id",
        "rank",
        "bigint(neighbour_id) AS vec_id",
        "score",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings with a cosine similarity of 0.93 or more, and flag one per group to keep."""
    groups = embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), by="label"
    )
    component_id = F.col("component_id").cast("long")
    return groups.select(
        "vec_id",
        "n_links",
        component_id,
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(c), false) FOR c IN embedding]) AND list_bool_or([c <> 0 FOR c IN embedding])
),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE CASE WHEN one <> other AND len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.93 END
),
reached(vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT other, origin FROM reached JOIN links ON one = vec_id WHERE origin < other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links, min(origin) AS component_id,
    vec_id = component_id AS kept
FROM reached GROUP BY vec_id
"""


def whitened_embeddings(
    spark: SparkSession,
    data_dir: str,
    components: int = 8,
    model_file: str | None = None,
) -> DataFrame:
    """Return each embedding's whitened coordinates along the top principal components.

    If ``model_file`` is given, the first run saves the fitted model there and later runs reuse it.
    ``identity_error`` then measures how far the covariance has drifted since the model was fitted.
    """
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    if not model_file:
        return whitening_report(vectors, components)
    if not files.exists(spark, model_file):
        whitening.fit_whitening(vectors, components).save(spark, model_file)
    return _explode_whitened_coordinates(
        vectors, whitening.Whitening.load(spark, model_file)
    )


def whitening_report(
    vectors: DataFrame, components: int, dimensions: int | None = None
) -> DataFrame:
    """Whiten the ``embedding`` column and explode it into one row per ``component``, numbered from 1.

    Each row has the ``whitened`` coordinate, the ``explained`` variance ratio, and the overall ``identity_error``.
    """
    return _explode_whitened_coordinates(
        vectors, whitening.fit_whitening(vectors, components, dimensions=dimensions)
    )


def _explode_whitened_coordinates(
    vectors: DataFrame, model: whitening.Whitening
) -> DataFrame:
    whitened = whitening.whiten(vectors, model).drop("embedding")
    report_cols = {
        "component": F.col("component") + 1,
        "explained": F.lit(model.explained.tolist()).cast("array<double>")[
            F.col("component")
        ],
        "identity_error": F.lit(
            whitening.identity_error(whitened, len(model.variances))
        ),
    }
    coordinates = F.posexplode("whitened").alias("component", "whitened")
    return whitened.select(*whitened.drop("whitened").columns, coordinates).withColumns(
        report_cols
    )


def integer_whitening_report(vectors: DataFrame, components: int) -> DataFrame:
    """Return :func:`whitening_report` for quantised vectors, with their count ``n`` and exact ``deviation`` values."""
    dimensions = whitening.most_common_length(vectors)
    valid_vectors = whitening.filter_valid_vectors(
        vectors.select("vec_id", "embedding"), dimensions
    )
    report = whitening_report(
        whitening.with_deviations(valid_vectors, dimensions), components, dimensions
    )
    return report.select(
        "vec_id",
        "component",
        "n",
        "deviation",
        "whitened",
        "explained",
        "identity_error",
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each conversation prefix with its conversation count and the amount of duplicate text in its subtree."""
    return trie_report(
        conversation_trie.build_prefix_trie(
            read_table(spark, data_dir, "conversations")
        )
    )


def trie_report(trie: conversation_trie.Trie) -> DataFrame:
    """Return statistics for each trie node, keyed by its minimum ``conv_id`` and its depth."""
    return conversation_trie.with_end_digests(trie).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        "ends_sha256",
    )


TURN_LISTS = """
SELECT conv_id, list(said ORDER BY turn NULLS FIRST, said) AS turns
FROM (SELECT conv_id, turn, {'role': coalesce(role, ''), 'text': coalesce(text, '')} AS said FROM conversations)
WHERE conv_id IS NOT NULL GROUP BY conv_id
"""


def trie_report_sql(turn_lists: str) -> str:
    """Build the SQL equivalent of :func:`trie_report` from a query returning ``conv_id`` and a list of ``turns``."""
    return f"""
WITH steps AS (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM ({turn_lists})),
paths AS (
    SELECT conv_id, depth, min(conv_id) OVER (PARTITION BY turns[:depth]) AS owner, depth = len(turns) AS is_last,
        coalesce(length(turns[depth].text), 0) AS size
    FROM steps
),
nodes AS (
    SELECT own.owner, own.depth, above.owner AS parent, own.size, count(*) AS n_convs,
        sha256(coalesce(string_agg(own.conv_id, ',' ORDER BY own.conv_id) FILTER (own.is_last), '')) AS ends_sha256,
        (SELECT count(DISTINCT below.owner) FROM paths at_node JOIN paths below USING (conv_id)
         WHERE (at_node.owner, at_node.depth, below.depth) = (own.owner, own.depth, own.depth + 1)) AS n_children
    FROM paths own LEFT JOIN paths above ON above.conv_id = own.conv_id AND above.depth = own.depth - 1
    GROUP BY own.owner, own.depth, parent, own.size
),
subtrees AS (
    SELECT DISTINCT top.owner AS top_owner, top.depth AS top_depth, below.owner, below.depth
    FROM paths top JOIN paths below ON below.conv_id = top.conv_id AND below.depth >= top.depth
),
totals AS (
    SELECT top_owner AS owner, top_depth AS depth, count(*) FILTER (n_children = 0) AS n_leaves,
        sum((n_convs - 1) * size)::BIGINT AS saved_tokens
    FROM subtrees JOIN nodes USING (owner, depth) GROUP BY top_owner, top_depth
)
SELECT owner AS conv_id, depth, parent AS parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256
FROM nodes JOIN totals USING (owner, depth)
"""


CONVERSATION_PREFIXES_SQL = trie_report_sql(TURN_LISTS)


JOBS = {
    job.__name__: job
    for job in (
        url_verdicts,
        document_languages,
        quality_scores,
        near_duplicates,
        repeated_passages,
        benchmark_overlap,
        secret_spans,
        piece_ids,
        packed_tokens,
        embedding_neighbours,
        embedding_duplicates,
        whitened_embeddings,
        conversation_prefixes,
    )
}
