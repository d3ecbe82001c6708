import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import _word_cache
from tallyhouse.llm._arrays import flatten_bytes, to_list_array, lengths_to_offsets
from tallyhouse.llm._word_cache import WordCache


def spell(word):
    """Return fake token IDs: none for some words, and more than fit in a cache slot for others."""
    return [byte for byte in word.encode() if byte not in b" a"]


def encode_words(words):
    ids = list(map(spell, words.to_pylist()))
    return np.array(sum(ids, []), np.int32), lengths_to_offsets(
        np.array(list(map(len, ids)))
    )


def encode(cache, texts):
    data, offsets = flatten_bytes(pa.array(texts, pa.string()))
    ids, offsets = cache.encode(data, offsets, lambda chunk: chunk[1:] == ord(" "))
    return to_list_array(ids, np.diff(offsets)).to_pylist()


@pytest.mark.parametrize("capacity", [1, 7, 10_000])
def test_ids_are_independent_of_cache_state(capacity):
    rng = random.Random(0)
    cache = WordCache(encode_words, capacity)
    words = [
        stem * length + suffix
        for stem in "aé\0"
        for length in range(40)
        for suffix in ("", "\0", "b", "\x1f")
    ]
    for batch_size in (0, 1, 50, 50, 50):
        texts = [
            " ".join(rng.choices(words, k=rng.randrange(20))) for _ in range(batch_size)
        ]
        assert encode(cache, texts) == list(map(spell, texts))


def test_long_text_is_chunked_at_word_boundaries(monkeypatch):
    monkeypatch.setattr(_word_cache, "PIECE_BYTES", 20)
    words = [f" é{i}" * (1 + i % 2) + "x" * (70 * (i == 40)) for i in range(99)]
    encoder_calls = []
    cache = WordCache(
        lambda batch: encoder_calls.append(batch.to_pylist()) or encode_words(batch),
        10_000,
    )
    assert encode(cache, ["".join(words)]) == [spell("".join(words))]
    assert {word.strip() for batch in encoder_calls for word in batch} == set(
        "".join(words).split()
    ) and len(encoder_calls) > 20


def test_cached_word_is_not_reencoded():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words.to_pylist()) or encode_words(words),
        10_000,
    )
    for texts in (["one two two"], ["one three two"]):
        encode(cache, texts)
    assert cache_misses == ["one", " two", " three"]
