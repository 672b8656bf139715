import base64
import os
import struct
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ringplan.llm.batches import to_list_array
from ringplan.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_documents,
    encode_documents,
)
from ringplan.llm.queries import RANK_FILE, bpe_round_trip, load_vocabulary
from tests.llm.corpora import collect_by_id, make_documents, with_clashing_columns
from tests.support import (
    assert_rows_equal,
    data_dir,
    make_df,
    physical_plan,
    collect_rows,
    run_sql,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  we'LL \n\n x\t\r\n",
    "<|endoftext|>",
    "😀漢字ᚠ é́\0",
    "a  b　\nc\u0085 ",
    "a" * 3001,
]


@pytest.fixture(scope="module")
def vocabulary() -> ByteBpe:
    return load_vocabulary()


@pytest.fixture(scope="module")
def standard() -> tiktoken.Encoding:
    lines = (Path(os.environ["TOKENIZER_DIR"]) / RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "standard", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text() | st.text(" \n\t\r'stlé   \x1c\x85àß.1😀"), max_size=5))
def test_ids_and_offsets_match_reference_tokenizers_and_decoding_is_lossless(
    vocabulary, standard, texts
):
    ids, counts = vocabulary.encode(pa.array(texts, pa.string()))
    assert to_list_array(ids, counts).to_pylist() == [
        standard.encode_ordinary(text) for text in texts
    ]
    spans = [
        span for text in texts for span in vocabulary.tokenizer.encode(text).offsets
    ]
    assert list(zip(*vocabulary.offsets(ids, counts))) == spans
    assert vocabulary.decode(ids, counts).to_pylist() == [
        text.encode() for text in texts
    ]


@pytest.mark.parametrize("packed", [False, True])
def test_encode_decode_round_trip(vocabulary, standard, packed):
    texts = [*EDGE_CASE_TEXTS, "Über die Brücke, 1234 Mal. " * 400_000]
    decoded_df = decode_documents(
        encode_documents(make_documents(enumerate(texts)), vocabulary, packed),
        vocabulary,
    )
    assert "Exchange" not in physical_plan(decoded_df)
    for doc_id, row in collect_by_id(
        decoded_df.drop("token_starts", "token_ends")
    ).items():
        ids = standard.encode_ordinary(texts[doc_id] or "")
        assert row["token_ids"] == (
            struct.pack(f"<{len(ids)}I", *ids) if packed else ids
        )
        assert (row["n_tokens"], row["text"]) == (len(ids), texts[doc_id] or "")


def test_handles_multibyte_character_split_across_tokens(vocabulary):
    row = encode_documents(make_documents([(1, "aᚠb")]), vocabulary).first()
    assert row.n_tokens > 3 and set(
        zip(row.token_starts[1:-1], row.token_ends[1:-1])
    ) == {(1, 2)}
    sequences = [row.token_ids[:2], row.token_ids[2:], [None, -5, 10**6], None]
    actual = collect_by_id(
        decode_documents(
            make_df("doc_id long, token_ids array<int>", enumerate(sequences)),
            vocabulary,
        )
    )
    assert actual[0]["decoded_bytes"] + actual[1]["decoded_bytes"] == "aᚠb".encode()
    assert [actual[doc_id]["text"] for doc_id in (0, 2, 3)] == ["a�", "�" * 3, ""]


def test_handles_duplicate_rows_column_collisions_invalid_utf8_and_empty_input(
    vocabulary,
):
    # Inject the byte 0xFF, which never occurs in valid UTF-8.
    input_df = with_clashing_columns(make_documents([(None, "")] * 2)).withColumn(
        "text", lit(b"a\xff").cast("string")
    )
    decoded_df = decode_documents(encode_documents(input_df, vocabulary), vocabulary)
    assert_rows_equal(
        decoded_df.select("doc_id", "text", "key", "`a.b`"),
        [(None, "a�", "mine", "mine")] * 2,
    )
    assert_rows_equal(
        decode_documents(encode_documents(make_documents([]), vocabulary), vocabulary),
        [],
    )
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})


def test_round_trip_query_digests_match_tiktoken(spark, standard):
    expected = []
    for doc_id, text in collect_rows(
        run_sql(data_dir("sf0.01"), "SELECT doc_id, coalesce(text, '') FROM documents")
    ):
        ids = standard.encode_ordinary(text)
        hashes = (
            sha256(content).hexdigest()
            for content in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *hashes, len(text)))
    assert_rows_equal(bpe_round_trip(spark, data_dir("sf0.01")), expected)
