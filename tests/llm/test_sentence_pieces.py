import random
import re

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tallyhouse.llm import _word_cache, queries, sentence_pieces
from tallyhouse.llm.character_map import CharacterMap
from tallyhouse.llm.piece_model import PieceModel
from tallyhouse.llm.sentence_pieces import decode_pieces, encode_pieces
from tests.llm import made_up

MODEL_FILE = queries.tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(MODEL_FILE)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(MODEL_FILE))


def make_edge_case_texts(processor, count):
    """Generate texts from random vocabulary pieces, whitespace runs and out-of-vocabulary characters."""
    rng = random.Random(0)
    edge_cases = [
        " ",
        "  ",
        " " * 19,
        "\n",
        "\r\n",
        "🙂",
        "𝔘",
        "\u2581",
        "<s>",
        "=" * 90,
        "\0",
    ]
    pieces = [
        processor.id_to_piece(piece_id).replace("\u2581", " ")
        for piece_id in range(259, len(processor))
    ]
    pools = [pieces, pieces[:600], edge_cases]
    return [
        "".join(rng.choice(rng.choice(pools)) for _ in range(rng.randrange(40)))
        for _ in range(count)
    ]


def make_unnormalised_texts(count):
    """Generate texts with ligatures, full-width forms, control characters and combining sequences."""
    rng = random.Random(0)
    characters = "aeoAﬁ①ｶﾞＡ㍿ﷺ¨α🙂  \t\n\0\x01\u00a0\u200b\u2581\u3000\u0301\u0302\u0308\u0323\u0344\u1100\u1161\u11a8"
    return ["".join(rng.choices(characters, k=rng.randrange(12))) for _ in range(count)]


def assert_matches_sentencepiece(spark, path, texts):
    piece_model = PieceModel.load(path)
    reference = SentencePieceProcessor(model_file=str(path))
    docs = made_up.documents(spark, enumerate([None, *texts]))
    for row in decode_pieces(encode_pieces(docs, piece_model), piece_model).collect():
        assert row.ids == reference.encode(row.text or "")
        assert row.decoded == reference.decode(row.ids)


def test_sample_matches_sentencepiece(spark, sample_dir, sample_rows, library):
    expected = {
        row["doc_id"]: library.encode(row["text"]) for row in sample_rows("documents")
    }
    results = queries.piece_ids(spark, sample_dir).collect()
    assert {row.doc_id: row.ids for row in results} == expected
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in results)


def test_chunked_long_text_matches_sentencepiece(model, library, monkeypatch):
    monkeypatch.setattr(_word_cache, "PIECE_BYTES", 100)
    monkeypatch.setattr(sentence_pieces, "_IDS_AT_ONCE", 7)
    text = "".join(make_edge_case_texts(library, 60))
    assert sentence_pieces._Encoder(model).encode(pa.array([text])).to_pylist() == [
        library.encode(text)
    ]
    rows = [
        [library.bos_id()] * 9 + library.encode(text),
        [],
        library.encode("one more"),
    ]
    assert sentence_pieces._Decoder(model).decode(pa.array(rows)).to_pylist() == list(
        map(library.decode, rows)
    )


def test_edge_case_rows_match_sentencepiece(spark, model, library):
    long_word = made_up.random_text(1, 3000, "etaoinsr").replace(" ", "")
    docs = made_up.documents(
        spark,
        [
            *made_up.EDGE_CASE_ROWS,
            *enumerate([long_word, *make_edge_case_texts(library, 3000)]),
        ],
    )
    result = decode_pieces(encode_pieces(docs, model, verify=True), model)
    made_up.assert_keeps_other_columns(result, "ids", "round_trip", "decoded")
    for row in result.collect():
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == library.decode(row.ids)
        assert row.round_trip == ("\u2581" not in (row.text or ""))


def test_alternate_normaliser_settings_match_sentencepiece(spark, library, tmp_path):
    # In the serialised model, these bytes enable add_dummy_prefix and disable remove_extra_whitespaces.
    normaliser_spec = b"identity\x12\x00\x18\x01\x20\x00"
    path = tmp_path / "squeezing.model"
    path.write_bytes(
        MODEL_FILE.read_bytes().replace(
            normaliser_spec, normaliser_spec[:-4] + b"\x18\x00\x20\x01"
        )
    )
    patched_model = PieceModel.load(path)
    reference = SentencePieceProcessor(model_file=str(path))
    assert patched_model.squeezes_spaces and not patched_model.adds_prefix
    for row in encode_pieces(
        made_up.documents(spark, list(enumerate(make_edge_case_texts(library, 300)))),
        patched_model,
    ).collect():
        assert row.ids == reference.encode(row.text)


@pytest.mark.parametrize("rules", ["nfkc", "nmt_nfkc", "nmt_nfkc_cf"])
def test_character_maps_match_sentencepiece(tmp_path, rules):
    map_only_options = dict.fromkeys(
        ["add_dummy_prefix", "escape_whitespaces", "remove_extra_whitespaces"], False
    )
    normaliser = SentencePieceNormalizer(rule_name=rules, **map_only_options)
    path = tmp_path / "mapping.model"
    path.write_bytes(
        MODEL_FILE.read_bytes()
        + SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
    )
    character_map = CharacterMap(PieceModel.load(path).character_map)
    all_characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for texts in (
        [],
        [""],
        ["plain"],
        ["e", "\u0301", all_characters, *make_unnormalised_texts(5000)],
    ):
        assert character_map.apply(pa.array(texts, pa.string())).to_pylist() == list(
            map(normaliser.normalize, texts)
        )


@pytest.mark.parametrize("squeezes_spaces", [False, True])
def test_model_with_character_map_matches_sentencepiece(
    spark, library, tmp_path, squeezes_spaces
):
    # Protobuf fields appended to the model file override earlier values.
    normaliser_proto = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_model_proto()
    path = tmp_path / "mapping.model"
    path.write_bytes(
        MODEL_FILE.read_bytes()
        + normaliser_proto
        + b"\x1a\x02\x20"
        + bytes([squeezes_spaces])
    )
    assert PieceModel.load(path).squeezes_spaces == squeezes_spaces
    assert_matches_sentencepiece(
        spark,
        path,
        ["\x01", *make_unnormalised_texts(2000), *make_edge_case_texts(library, 300)],
    )


def test_model_without_byte_fallback_matches_sentencepiece(spark, library, tmp_path):
    # Convert the byte pieces to control pieces, then append a field that disables byte fallback.
    model_bytes, num_replaced = re.subn(
        rb"(?s)(<0x..>\x15....\x18)\x06", b"\\1\x03", MODEL_FILE.read_bytes()
    )
    path = tmp_path / "unknown.model"
    path.write_bytes(model_bytes + b"\x12\x03\x98\x02\x00")
    assert num_replaced == 256
    assert_matches_sentencepiece(
        spark, path, ["𝔘𝔘", "", "𝔘", "𝔘 𝔘"] * 5 + make_edge_case_texts(library, 500)
    )


def test_unigram_model_selects_highest_scoring_segmentation(spark, model):
    # Synthetic vocabulary in which the longest match is not the highest-scoring segmentation.
    scores = {
        "a": -3.0,
        "b": -3.0,
        "c": -3.0,
        "ab": -1.0,
        "bc": -2.0,
        "abc": -9.0,
        "ca": -0.5,
    }
    pieces = model.pieces[:259] + tuple(
        (text, score, 1) for text, score in scores.items()
    )
    docs = made_up.documents(spark, [(1, "abc"), (2, "abca!"), (3, "abc" * 50)])
    rows = (
        encode_pieces(docs, PieceModel(pieces, False, False, False))
        .orderBy("doc_id")
        .collect()
    )
    segmentations = [[pieces[piece_id][0] for piece_id in row.ids] for row in rows]
    assert segmentations[:2] == [["ab", "c"], ["ab", "ca", "<0x21>"]]
    assert segmentations[2] == ["ab", "ca", "bc"] * 25


def test_decodes_null_special_and_out_of_range_ids(spark, model, library):
    hello_ids = library.encode("Hello")
    cases = [(None, ""), ([], ""), ([1, *hello_ids, 2], "Hello")]
    cases += [([None], " ⁇ "), ([-1, 10**9], " ⁇  ⁇ "), ([258], "\ufffd")]
    rows = decode_pieces(
        spark.createDataFrame(cases, "ids array<int>, expected string"), model
    ).collect()
    assert [row.decoded for row in rows] == [row.expected for row in rows]


def test_empty_table(no_docs, model):
    assert decode_pieces(encode_pieces(no_docs, model), model).collect() == []


def test_rejects_model_without_pieces(tmp_path):
    (tmp_path / "empty.model").write_bytes(b"")
    with pytest.raises(ValueError, match="no piece for unknown characters"):
        PieceModel.load(tmp_path / "empty.model")
