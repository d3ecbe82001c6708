import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.errors import OutputError
from tallyhouse.llm import packed_ids, queries
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tests.compare import assert_same_rows
from tests.llm import made_up

TOKENIZER_FILE = queries.tokenizer_path(queries.BYTE_TOKENIZER)


def expected_ids(texts, tokenizer_file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


@pytest.mark.parametrize("bits", range(1, 33))
def test_packs_every_width_as_little_endian_bit_stream(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 200)
    packed = packed_ids.pack_bits(ids, bits)
    assert int.from_bytes(packed, "little") == sum(
        int(token_id) << bits * index for index, token_id in enumerate(ids)
    )
    assert (
        len(packed) == 32 * bits
        and packed_ids.unpack_bits(packed, bits)[:200].tolist() == ids.tolist()
    )
    assert packed_ids.required_bit_width(1 << bits) == bits
    with pytest.raises(ValueError):
        packed_ids.pack_bits(np.array([1 << bits]), bits)


def test_random_access():
    rng = np.random.default_rng(0)
    sink = pa.BufferOutputStream()
    ids = rng.integers(0, 1 << 17, 150_000)
    writer = packed_ids.PackedWriter(sink, 17)
    writer.append(pa.array(["a"]), ids[:70], np.array([70]))
    writer.append(pa.array(["b", None]), ids[70:], np.array([149_900, 30]))
    writer.finish()
    content = sink.getvalue()
    reader = packed_ids.PackedReader(pa.BufferReader(content))
    assert reader.documents["start"].to_pylist() == [0, 70, 149_970]
    for start, stop in [
        (0, 0),
        (69, 71),
        (0, 150_000),
        *np.sort(rng.integers(0, 150_000, (50, 2))),
    ]:
        assert np.array_equal(reader.ids(start, stop), ids[start:stop])
    with pytest.raises(ValueError):
        packed_ids.PackedReader(pa.BufferReader(content[:-1]))


def test_sample_matches_reference_tokenizer(spark, sample_dir, sample_rows):
    doc_ids, texts = zip(
        *sorted((row["doc_id"], row["text"]) for row in sample_rows("documents"))
    )
    expected, start = [], 0
    for doc_id, ids in zip(doc_ids, expected_ids(texts)):
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        start += len(ids)
    assert_same_rows(queries.packed_tokens(spark, sample_dir).collect(), expected)


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_across_multiple_files(
    large_data_spark, tmp_path, name
):
    rng = random.Random(0)
    tokenizer_file = queries.tokenizer_path(name)
    fragments = [
        *"ab1 .'\n\n\t\r<|é語\u00a0\u2028\u0085🙂",
        "  ",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    random_rows = [
        (100 + i, "".join(rng.choices(fragments, k=30))) for i in range(3000)
    ]
    rows = [*made_up.EDGE_CASE_ROWS, *random_rows, (5000, "unit\x1fseparator")]
    docs = made_up.documents(large_data_spark, rows)
    manifest = write_token_files(
        docs, str(tmp_path), tokenizer_file, tokens_per_file=99
    )
    # Simulate a partial file left behind by a failed task.
    (tmp_path / "tokens-00000000-000000-lost.bin").write_bytes(b"half")

    stored_rows = sorted(
        read_token_files(large_data_spark, str(tmp_path)).collect(),
        key=lambda row: row.start,
    )
    doc_ids, texts = zip(*rows)
    assert manifest.count() > 4
    assert [row.doc_id for row in stored_rows] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.start for row in stored_rows[1:]] == np.cumsum(
        [len(row.ids) for row in stored_rows[:-1]]
    ).tolist()
    assert_same_rows(
        [(row.doc_id, row.ids) for row in stored_rows],
        zip(doc_ids, expected_ids(texts, tokenizer_file)),
    )


def test_writes_empty_table_and_rejects_existing_output(spark, no_docs, tmp_path):
    write_token_files(no_docs, str(tmp_path), TOKENIZER_FILE)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(OutputError):
        write_token_files(no_docs, str(tmp_path), TOKENIZER_FILE)
