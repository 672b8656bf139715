import os
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from ringplan.llm.batches import to_list_array
from ringplan.llm.queries import PIECE_MODEL_FILE, sentence_piece_round_trip
from ringplan.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from tests.llm.corpora import collect_by_id, make_documents, with_clashing_columns
from tests.support import (
    assert_rows_equal,
    data_dir,
    make_df,
    physical_plan,
    collect_rows,
    run_sql,
)


def field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protobuf field."""
    size, varint_prefix = len(payload), b""
    while size >= 0x80:
        size, varint_prefix = size >> 7, varint_prefix + bytes([size & 0x7F | 0x80])
    return bytes([field_number << 3 | 2]) + varint_prefix + bytes([size]) + payload


def build_model_variants() -> dict[str, bytes]:
    """Return the public model, its normalizer and symbol variants, and a synthetic unigram model with no byte pieces."""
    public_model = (Path(os.environ["TOKENIZER_DIR"]) / PIECE_MODEL_FILE).read_bytes()
    case_fold_spec = field(
        3, SentencePieceNormalizer(rule_name="nmt_nfkc_cf").serialized_normalizer_spec()
    )
    # Each pair is (add_dummy_prefix, remove_extra_whitespaces).
    space_flags = (1, 0), (1, 1), (0, 1)
    prefix_spec, collapse_spec, no_prefix_spec = (
        field(3, bytes([0x18, add, 0x20, drop, 0x28, 1])) for add, drop in space_flags
    )
    symbols = b"".join(
        field(1, field(1, symbol.encode()) + b"\x18\x04")
        for symbol in ("<Ａ>", "<Ａ", "  e")
    )
    unk_piece = field(1, field(1, b"<unk>") + b"\x18\x02")
    small_vocab = unk_piece + b"".join(
        field(1, field(1, piece.encode())) for piece in ("▁", "e", "e▁e")
    )
    return {
        "public": public_model,
        "folding": public_model + case_fold_spec + prefix_spec,
        "squeezing": public_model + case_fold_spec + collapse_spec,
        "symbols": public_model + symbols + case_fold_spec + no_prefix_spec,
        "few pieces": small_vocab + case_fold_spec + collapse_spec,
    }


@pytest.fixture(scope="module")
def models() -> dict[str, tuple[PieceModel, SentencePieceProcessor]]:
    return {
        name: (PieceModel(model), SentencePieceProcessor(model_proto=model))
        for name, model in build_model_variants().items()
    }


# Whitespace and control characters, a letter with combining marks, compatibility forms, and decomposed syllables.
EDGE_CASE_CHARACTERS = (
    " \t\n\0\x01\xa0\u3000\u200b▁"
    + "e\u0301\u0323"
    + "Ａﬁ㍿¨𓀀>"
    + "\u1100\u1161\u11a8ｶﾞ"
)
EDGE_CASE_FRAGMENTS = st.lists(st.sampled_from([*EDGE_CASE_CHARACTERS, "  ", "<Ａ"]))


@pytest.mark.parametrize(
    "name", ["public", "folding", "squeezing", "symbols", "few pieces"]
)
@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(st.text() | EDGE_CASE_FRAGMENTS.map("".join), max_size=4))
def test_ids_spans_and_decoding_match_sentencepiece(models, name, texts):
    model, reference = models[name]
    ids, starts, ends, counts = model.encode(pa.array(texts, pa.string()))
    assert model.decode(ids, counts).to_pylist() == [
        reference.decode(reference.encode(text)) for text in texts
    ]
    for text, *actual in zip(
        texts,
        *(to_list_array(values, counts).to_pylist() for values in (ids, starts, ends)),
    ):
        expected = reference.encode(
            text, return_type="offset_mapping", return_bytes=True
        )
        assert actual[0] == expected["ids"]
        # Our spans exclude characters removed before the first piece, whereas SentencePiece may include them.
        if name == "public" or reference.normalize(text[:1]).strip("▁"):
            assert list(zip(*actual[1:])) == expected["offsets"]


def test_spans_are_byte_offsets_into_original_text(models):
    text = "  Ｈｅｌｌｏ   ﬁne cafe\u0301 𓀀 "
    row = encode_pieces(
        make_documents([(1, text)]), models["squeezing"][0], round_trip=True
    ).first()
    span_texts = [
        text.encode()[start:end].decode()
        for start, end in zip(row.token_starts, row.token_ends)
    ]
    assert span_texts == [
        "Ｈｅｌｌ",
        "ｏ",
        "   ﬁne",
        " cafe\u0301",
        " ",
        "",
        "",
        "",
        "𓀀",
    ]
    assert row.decoded_text == "hello fine café 𓀀"


def test_encode_decode_round_trip(models):
    model, reference = models["public"]
    texts = [
        None,
        "",
        " ",
        "<s> a\0  b\n\n</s> ",
        "😀漢字ᚠ",
        "a" * 30_001,
        "Über die Brücke, 1234 Mal. " * 60_000,
    ]
    decoded_df = decode_pieces(
        encode_pieces(make_documents(enumerate(texts)), model), model
    )
    assert "Exchange" not in physical_plan(decoded_df)
    for doc_id, row in collect_by_id(decoded_df).items():
        text = texts[doc_id] or ""
        offsets = [0, *row["token_ends"]]
        assert (row["token_ids"], row["text"]) == (reference.encode(text), text)
        assert row["token_starts"] == offsets[:-1] and offsets[-1] == len(text.encode())
        assert row["n_tokens"] == len(row["token_ids"])


def test_handles_invalid_token_ids_duplicate_rows_clashing_columns_and_empty_input(
    models,
):
    model, reference = models["public"]
    sequences = [None, [None, -5, 10**6], reference.encode("𓀀")[:2]]
    rows_by_id = collect_by_id(
        decode_pieces(
            make_df("doc_id long, token_ids array<int>", enumerate(sequences)), model
        )
    )
    assert [rows_by_id[doc_id]["text"] for doc_id in range(3)] == [
        "",
        reference.decode([0] * 3),
        "�",
    ]
    # Deliberately inject the byte 0xFF, which is never valid in UTF-8.
    df = with_clashing_columns(make_documents([(None, "")] * 2)).withColumn(
        "text", lit(b"a\xff").cast("string")
    )
    decoded_df = decode_pieces(encode_pieces(df, model), model)
    assert_rows_equal(
        decoded_df.select("doc_id", "text", "key", "`a.b`"),
        [(None, "a�", "mine", "mine")] * 2,
    )
    assert_rows_equal(
        decode_pieces(encode_pieces(make_documents([]), model), model), []
    )


def test_rejects_model_with_whitespace_as_suffix():
    with pytest.raises(ValueError, match="end in their space"):
        PieceModel(build_model_variants()["public"] + field(2, b"\xc0\x01\x01"))


def test_query_digests_match_sentencepiece(spark, models):
    reference, expected = models["public"][1], []
    for doc_id, text in collect_rows(
        run_sql(data_dir("sf0.01"), "SELECT doc_id, coalesce(text, '') FROM documents")
    ):
        ids = reference.encode(text)
        hashes = (
            sha256(content.encode()).hexdigest()
            for content in (",".join(map(str, ids)), reference.decode(ids))
        )
        expected.append((doc_id, len(ids), *hashes, len(text.encode())))
    assert_rows_equal(sentence_piece_round_trip(spark, data_dir("sf0.01")), expected)
