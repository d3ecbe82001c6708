"""Preprocessing pipeline that converts raw documents to token IDs for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir``
is the input directory containing the ``documents`` and ``benchmark`` tables. Every stage except the last
preserves the input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

import logging
import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import cli
from tallyhouse.llm import (
    decontamination,
    jaccard_join,
    language,
    queries,
    secret_scan,
    sentence_pieces,
)
from tallyhouse.llm.piece_model import PieceModel
from tallyhouse.sources.inputs import compute_input_fingerprint
from tallyhouse.sources.lake import Lake

PROGRESS_NOTE = "corpus"

logger = logging.getLogger("tallyhouse.corpus_pipeline")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, including null texts and texts with no letters.

    The language model is trained on documents that have a ``lang`` label and are not held out. If there are
    none, only texts with no letters are dropped. Duplicate rows get the same result, and very long texts are
    processed in chunks without truncation.
    """
    return language.drop_unidentified(
        docs, language.fit_language_model(docs.filter(~queries.is_held_out()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ID in each group of exact or near duplicates.

    Null IDs sort last. Null and blank texts never count as duplicates and are kept. Very long texts are
    compared on all their shingles.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null texts are kept. Very long texts are scanned without truncation.
    """
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in every text, regardless of text or credential length. No rows are dropped.

    ``n_chars`` is updated only for rows whose text changes.
    """
    return secret_scan.mask_secrets(
        docs, length_col="n_chars" if "n_chars" in docs.columns else None
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, adding or overwriting the ``ids``, ``n_tokens`` and ``round_trip`` columns.

    Null and empty texts produce no token IDs. Very long texts are encoded without truncation.
    """
    model = PieceModel.load(queries.tokenizer_path(queries.PIECE_MODEL))
    return sentence_pieces.encode_pieces(docs, model, verify=True).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to a table that the next stage reads.

    Tables are written to ``out_dir``, which defaults to the shared directory. A rerun with the same
    ``out_dir`` resumes after the last completed stage, unless the input files have changed. Each stage
    attempt writes a new table, so existing output is never overwritten.
    """
    lake = Lake.at(spark, out_dir)
    fingerprint = (
        compute_input_fingerprint(spark, sf_dir, ["documents", "benchmark"])
        if out_dir
        else None
    )
    progress = lake.latest_note(PROGRESS_NOTE)
    stage_tables = (
        progress["tables"] if progress and progress["inputs"] == fingerprint else {}
    )
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if name not in stage_tables:
            stage_tables[name] = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(lake.path(stage_tables[name]))
            lake.append_note(
                PROGRESS_NOTE, {"inputs": fingerprint, "tables": stage_tables}
            )
        docs = lake.read(stage_tables[name])
        logger.info(
            "The stage %s left %d rows in %s",
            name,
            docs.count(),
            lake.path(stage_tables[name]),
        )
    return docs


def prepare(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the pipeline and return the output document and token counts."""
    return run(spark, data_dir, out_dir).selectExpr(
        "count(*) AS n_documents", "coalesce(sum(n_tokens), 0) AS n_tokens"
    )


if __name__ == "__main__":
    sys.exit(cli.main(jobs={"prepare": prepare}, program="corpus_pipeline"))
