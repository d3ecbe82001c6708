"""Language identification that treats each document as a mixture of languages.

Each language has a distribution over hashed byte n-grams, estimated from all labelled documents. A
document is split into short spans, each with one latent language. Expectation-maximisation (EM) estimates
the language proportions from the spans' n-gram likelihoods. The selected set of languages is the one
with the highest likelihood after a per-language penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import DataQualityError
from tallyhouse.llm import _arrays as arrays
from tallyhouse.llm._tasks import SLICE_BYTES, annotate, map_slices, as_text
from tallyhouse.operators.materialize import materialize

UNDETERMINED = "und"

_ORDERS = (2, 4)
_FEATURE_BITS = 18
_NO_FEATURE = 1 << _FEATURE_BITS
_SPAN_BYTES = 32
_POOLED_SHARE = 0.01
_TOLERANCE = 1e-3
_LANGUAGES_COUNTED_AT_ONCE = 32
_LANGUAGES_PER_SLICE = 64
_PIECE_BYTES = 1 << 20

_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A sparse model holding the observed hashed n-grams (``features``) and ``weights`` of each of its ``languages``.

    A weight is the n-gram's log likelihood ratio against a language in which it was never observed. Only these
    ratios matter, so the model size scales with the observed n-grams rather than with languages times n-grams.
    """

    languages: tuple[str, ...]
    features: tuple[np.ndarray, ...]
    weights: tuple[np.ndarray, ...]

    def rows(self) -> Iterator[np.ndarray]:
        """Yield a dense weight vector for each language, indexed by feature."""
        for features, weights in zip(self.features, self.weights, strict=True):
            row = np.zeros(_NO_FEATURE + 1, np.float32)
            row[features] = weights
            yield row


def fit_language_model(
    examples: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    max_model_bytes: int = 256 << 20,
) -> LanguageModel:
    """Fit a model from the n-gram counts of all ``examples``, for any number of languages.

    Rows with no label or no letters are ignored. The model is broadcast, so fitting fails if it would exceed
    ``max_model_bytes``; the default allows 33 million (language, n-gram) pairs.
    """
    labelled = examples.select(
        F.col(label_col).cast("string").alias("lang"), as_text(text_col).alias("text")
    ).dropna()
    partial_counts = map_slices(
        labelled, "lang string, feature int, count long", _count_ngrams
    )
    totals = materialize(
        partial_counts.groupBy("lang", "feature").agg(
            F.sum("count").cast("float").alias("count")
        )
    )
    if 8 * totals.rows > max_model_bytes:
        raise DataQualityError(
            f"A model of the values of {label_col} would take {8 * totals.rows} bytes"
        )
    counts_by_lang = totals.frame.groupBy("lang").agg(
        F.collect_list(F.struct("feature", "count")).alias("seen")
    )
    table = (
        counts_by_lang.select("lang", "seen.feature", "seen.count")
        .toArrow()
        .sort_by("lang")
    )
    features, counts = (
        [row.values.to_numpy() for row in table[name]] for name in ("feature", "count")
    )

    freqs = [lang_counts / lang_counts.sum(dtype=np.float64) for lang_counts in counts]
    pooled = np.full(_NO_FEATURE, 1e-12)
    # Smooth towards the pooled distribution so that languages are treated alike regardless of their example counts.
    for lang_features, lang_freqs in zip(features, freqs):
        pooled[lang_features] += _POOLED_SHARE * lang_freqs / len(freqs)
    # Scale the weights down because overlapping n-grams count each byte several times.
    weights = (
        np.log1p(lang_freqs / pooled[lang_features]).astype(np.float32) / sum(_ORDERS)
        for lang_features, lang_freqs in zip(features, freqs)
    )
    return LanguageModel(
        tuple(table["lang"].to_pylist()), tuple(features), tuple(weights)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", penalty: float = 1.0
) -> DataFrame:
    """Add ``languages`` (each ``lang`` with its ``share``, largest first), ``lang_pred`` and ``score``.

    ``lang_pred`` is the language with the largest share, with ties broken by name. ``score`` is that share
    times the probability that this part of the text is in that language. Each additional language must raise
    the log likelihood by ``penalty`` times the logarithm of the text length. The result is ``und`` with
    score 0 if the text is null or has no letters, or if the model has no languages. Rows are classified
    independently.

    Texts are never truncated and need eight bytes of memory per language and span. Empty input gives empty
    output, and existing columns with the same names as the output columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "languages array<struct<lang: string, share: double>>, lang_pred string, score double"
    slice_bytes = SLICE_BYTES // (len(model.languages) // _LANGUAGES_PER_SLICE + 1)
    return annotate(
        docs,
        as_text(text_col),
        schema,
        partial(_identify_languages, broadcast_model, penalty),
        slice_bytes,
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_score: float = 0.4,
) -> DataFrame:
    """Keep rows whose :func:`identify_languages` score is at least ``min_score``, with their columns unchanged.

    The default keeps a text split evenly between two languages. A model with no languages cannot score
    texts, so in that case every row containing a letter is kept.
    """
    if not model.languages:
        return docs.filter(as_text(text_col).rlike(r"\p{L}"))
    nested = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return (
        identify_languages(nested, model)
        .filter((F.col("score") > 0) & (F.col("score") >= min_score))
        .select("row.*")
    )


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL")


def _normalize_texts(
    texts: pa.Array, opens: bool = True, closes: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of the lowercased words, separated and padded by single spaces, and each text's offsets."""
    prefix, suffix, separator = (
        pa.scalar(" " * add_space, texts.type) for add_space in (opens, closes, False)
    )
    data, offsets = arrays.flatten_bytes(
        pc.binary_join_element_wise(prefix, pc.utf8_lower(texts), suffix, separator)
    )
    data = arrays.translate(data, _LETTERS_ONLY)
    is_extra_space = np.append(False, (data[1:] == 32) & (data[:-1] == 32))
    is_extra_space[offsets[:-1]] = False
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Yield the feature at each byte of the :func:`_normalize_texts` output, per n-gram order, and the text offsets.

    A single text is processed in span-aligned chunks to keep memory usage bounded.
    """
    if len(texts) > 1:
        data, offsets = _normalize_texts(texts)
        yield _hash_ngrams(data, offsets), offsets
        return
    text_bytes = arrays.flatten_bytes(texts)[0]
    start = 0
    carryover = np.zeros(0, np.uint8)
    while start < len(text_bytes):
        end = min(start + _PIECE_BYTES, len(text_bytes))
        while end < len(text_bytes) and text_bytes[end] >> 6 == 0b10:
            end += 1
        chunk = arrays.to_binary_array(text_bytes, np.array([start, end])).cast(
            pa.large_string()
        )
        data = _normalize_texts(chunk, opens=start == 0, closes=end == len(text_bytes))[
            0
        ]
        data = np.append(
            carryover, data[int(start > 0 and carryover[-1] == data[0] == 32) :]
        )
        n_ready = (
            len(data)
            if end == len(text_bytes)
            else max(len(data) // _SPAN_BYTES - 1, 0) * _SPAN_BYTES
        )
        if n_ready:
            yield [
                hashed[:n_ready]
                for hashed in _hash_ngrams(data, np.array([0, len(data)]))
            ], np.array([0, n_ready])
        start, carryover = end, data[n_ready:]


def _hash_ngrams(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    windows = arrays.sliding_uint64(data).copy()
    features = []
    for order in _ORDERS:
        hashed = (
            (windows & (1 << 8 * order) - 1) * arrays.GOLDEN >> 64 - _FEATURE_BITS
        ).view(np.int64)
        tail_lengths = np.minimum(np.diff(offsets), order - 1)
        hashed[arrays.concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = (
            _NO_FEATURE
        )
        features.append(hashed)
    return features


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    counts: dict[str, np.ndarray] = {}

    def flush() -> Iterator[list]:
        while counts:
            language, lang_counts = counts.popitem()
            features = np.flatnonzero(lang_counts[:_NO_FEATURE])
            yield [pa.repeat(language, len(features)), features, lang_counts[features]]

    for batch in batches:
        batch = batch.filter(_has_letter(batch["text"]))
        for language in pc.unique(batch["lang"]).to_pylist():
            if language not in counts:
                if len(counts) == _LANGUAGES_COUNTED_AT_ONCE:
                    yield from flush()
                counts[language] = np.zeros(_NO_FEATURE + 1, np.int64)
            for features_by_order, _ in _extract_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                for features in features_by_order:
                    np.add.at(counts[language], features, 1)
    yield from flush()


def _identify_languages(shared: Broadcast, penalty: float, texts: pa.Array) -> list:
    model = shared.value
    labels = pa.array([*model.languages, UNDETERMINED])
    shares = np.zeros((len(texts), len(labels)))
    scores = np.zeros(len(texts))
    valid_indices = np.flatnonzero(_has_letter(texts).to_numpy(zero_copy_only=False))
    if len(valid_indices) and model.languages:
        spans = _Spans.of(
            texts if len(valid_indices) == len(texts) else texts.take(valid_indices),
            model,
        )
        shares[valid_indices, :-1], scores[valid_indices] = _select_best_mixtures(
            spans, penalty
        )
    order = np.argsort(-shares, axis=1, kind="stable")
    shares = np.take_along_axis(shares, order, axis=1)
    is_present = shares > 0
    mixtures = pa.StructArray.from_arrays(
        [labels.take(order[is_present]), shares[is_present]], ["lang", "share"]
    )
    predicted = labels.take(
        np.where(is_present[:, 0], order[:, 0], len(model.languages))
    )
    return [arrays.to_list_array(mixtures, is_present.sum(axis=1)), predicted, scores]


@dataclass(frozen=True)
class _Spans:
    """Span likelihoods (languages by spans), span lengths and per-text span counts for a batch of texts."""

    likelihoods: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, model: LanguageModel) -> _Spans:
        # Over-allocate because lowercasing can increase the byte length. Unused capacity takes no physical memory.
        capacity = texts.nbytes // _SPAN_BYTES * 2 + 2 * len(texts)
        likelihoods = np.empty((len(model.languages), capacity))
        lengths = []
        n_spans = 0
        for features, offsets in _extract_ngrams(texts):
            per_text = np.maximum(np.diff(offsets) // _SPAN_BYTES, 1)
            starts = np.repeat(
                offsets[:-1], per_text
            ) + _SPAN_BYTES * arrays.concat_ranges(0, per_text)
            sums = [
                np.add.reduceat(
                    sum(row.take(feature_ids) for feature_ids in features), starts
                )
                for row in model.rows()
            ]
            log_likelihoods = np.array(sums, np.float64)
            n_spans = n_spans + len(starts)
            likelihoods[:, n_spans - len(starts) : n_spans] = np.exp(
                log_likelihoods - log_likelihoods.max(axis=0)
            )
            lengths.append(np.diff(starts, append=offsets[-1]).astype(np.uint8))
        return cls(
            likelihoods[:, :n_spans],
            np.concatenate(lengths),
            per_text if len(texts) > 1 else np.array([n_spans]),
        )

    def of_texts(self, text_mask: np.ndarray) -> _Spans:
        if text_mask.all():
            return self
        span_mask = np.repeat(text_mask, self.per_text)
        return _Spans(
            self.likelihoods.compress(span_mask, axis=1),
            self.lengths[span_mask],
            self.per_text[text_mask],
        )

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            values, arrays.lengths_to_offsets(self.per_text)[:-1], axis=-1
        )

    def mixed(self, shares: np.ndarray) -> np.ndarray:
        """Return the mixture likelihood of each span given ``shares`` (languages by texts)."""
        return sum(
            np.repeat(lang_shares, self.per_text) * row
            for lang_shares, row in zip(shares, self.likelihoods)
            if lang_shares.any()
        )

    def expected_spans(self, shares: np.ndarray) -> np.ndarray:
        """Return the expected span count per language and text given ``shares`` (the E-step)."""
        expected = np.zeros_like(shares)
        normalizer = 1 / self.mixed(shares)
        for language in np.flatnonzero(shares.any(axis=1)):
            expected[language] = shares[language] * self.sum_by_text(
                self.likelihoods[language] * normalizer
            )
        return expected


def _select_best_mixtures(
    spans: _Spans, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select each text's language set by penalised likelihood, and return its shares and score."""
    n_languages = len(spans.likelihoods)
    text_indices = np.arange(len(spans.per_text))
    language_cost = penalty * np.log(spans.sum_by_text(spans.lengths))
    full_shares, upper_bound = _run_em(spans, np.ones((n_languages, len(text_indices))))
    ranks = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)
    shares = full_shares.copy()
    best_objective = np.full(len(text_indices), -np.inf)
    for size in range(1, n_languages + 1):
        # Prune using the likelihood of the full mixture, which no subset of languages can exceed.
        can_improve = upper_bound - size * language_cost > best_objective
        if not can_improve.any():
            break
        fitted_shares, log_likelihood = _run_em(
            spans.of_texts(can_improve), (full_shares * (ranks < size))[:, can_improve]
        )
        objective = log_likelihood - size * language_cost[can_improve]
        is_better = objective > best_objective[can_improve]
        improved = text_indices[can_improve][is_better]
        shares[:, improved], best_objective[improved] = (
            fitted_shares[:, is_better],
            objective[is_better],
        )

    top_lang = shares.argmax(axis=0)
    responsibilities = spans.mixed(
        shares * (np.arange(n_languages)[:, None] == top_lang)
    ) / spans.mixed(shares)
    evidence = np.array(
        [spans.sum_by_text(np.log(row) * responsibilities) for row in spans.likelihoods]
    )
    odds = np.exp(evidence - evidence.max(axis=0))
    return shares.T, shares[top_lang, text_indices] * odds[
        top_lang, text_indices
    ] / odds.sum(axis=0)


def _run_em(spans: _Spans, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run EM from ``start`` until the shares converge, and return each text's shares and log likelihood."""
    shares = start / start.sum(axis=0)
    active_spans = spans
    active_indices = np.arange(len(spans.per_text))
    while len(active_indices):
        expected = active_spans.expected_spans(shares[:, active_indices])
        updated = expected / expected.sum(axis=0)
        not_converged = (
            np.abs(updated - shares[:, active_indices]).max(axis=0) > _TOLERANCE
        )
        shares[:, active_indices] = updated
        active_spans = active_spans.of_texts(not_converged)
        active_indices = active_indices[not_converged]
    return shares, spans.sum_by_text(np.log(spans.mixed(shares)))
