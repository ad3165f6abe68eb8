import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, make_edge_case_rows, sha256, read_table_rows
from tests.support import create_df, sort_rows, collect_rows
from tillflow.llm import byte_bpe, queries
from tillflow.llm.vocabulary import SPLIT_PATTERN

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tiktoken_ids(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def codec(ranks):
    return byte_bpe.Codec(ranks)


@settings(deadline=None, max_examples=400)
@given(text=st.text() | st.text(alphabet="ab's \n\t\r\x1c\x85\xa0▁é1"))
def test_encoding_matches_tiktoken_for_arbitrary_text(codec, tiktoken_ids, text):
    assert codec.encode([text])[0].tolist() == tiktoken_ids(text)


def test_pre_tokenization_matches_tiktoken_across_code_points(codec, tiktoken_ids):
    text = "".join(
        f"{chr(code_point)}'s "
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    )
    assert codec.encode([text])[0].tolist() == tiktoken_ids(text)


def test_merges_lowest_rank_first_and_skips_merging_pre_tokens_in_vocabulary():
    codec = byte_bpe.Codec(
        BYTE_RANKS | {b"bc": 300, b"ab": 400, b"aa": 500, b"xyz": 600}
    )
    assert codec.encode(["abc", "aaa", "xyz", "xyzx"])[0].tolist() == [
        97,
        300,
        500,
        97,
        600,
        120,
        121,
        122,
        120,
    ]


def test_pre_token_cache_eviction_does_not_affect_encoding(
    monkeypatch, codec, tiktoken_ids
):
    monkeypatch.setattr(byte_bpe, "_MEMO_BYTES", 0)
    for text in ("one two", "two three"):
        assert codec.encode([text])[0].tolist() == tiktoken_ids(text)


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        byte_bpe.build_sentencepiece_model({b"a": 0})


def test_round_trips_edge_case_rows(spark, ranks, tiktoken_ids):
    rows = [*make_edge_case_rows(), (1, "<|endoftext|> <unk>")]
    decoded_df = byte_bpe.decode(byte_bpe.encode(documents(spark, rows), ranks), ranks)
    expected = [
        (doc_id, tiktoken_ids(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert collect_rows(decoded_df) == sort_rows(expected)
    assert (
        collect_rows(
            byte_bpe.decode(byte_bpe.encode(documents(spark, []), ranks), ranks)
        )
        == []
    )


def test_invalid_ids_decode_to_null(spark):
    id_lists = [[104, 105], [], [104, 999], [-1], [None], None, [195]]
    decoded_df = byte_bpe.decode(
        create_df(
            spark, list(enumerate(id_lists)), "doc_id long, token_ids array<int>"
        ),
        BYTE_RANKS,
    )
    assert [value for _, value in collect_rows(decoded_df, "doc_id", "decoded")] == [
        b"hi",
        b"",
        *[None] * 4,
        b"\xc3",
    ]


def test_query_matches_tiktoken(spark, corpus_dir, tiktoken_ids):
    expected = [
        (
            doc_id,
            len(ids := tiktoken_ids(text)),
            sha256(",".join(map(str, ids))),
            sha256(text),
        )
        for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    assert collect_rows(queries.byte_bpe_round_trip(spark, corpus_dir)) == sort_rows(
        expected
    )
