import base64
from dataclasses import replace

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyreel.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_token_ids,
    encode_documents,
    split_at_safe_boundaries,
)
from tallyreel.llm.tokens import pack, tokenizer_path
from tallyreel.sources.literals import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_executed_plan

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def vocabulary() -> ByteBpe:
    return ByteBpe.from_file(tokenizer_path(RANK_FILE))


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    pairs = map(bytes.split, tokenizer_path(RANK_FILE).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "a"),
        (None, "no id"),
        (99, "Many  words. \n" * 20_000),
    ]
    encoded = encode_documents(
        with_conflicting_columns(create_documents_df(spark, rows)), vocabulary
    )
    result = encoded.withColumn("decoded", decode_token_ids("ids", vocabulary))
    expected = []
    for doc_id, text in rows:
        ids = library.encode_ordinary(text or "")
        expected.append((doc_id, len(ids), pack(ids), (text or "").encode()))
    assert_rows(result, expected)
    assert "Exchange" not in get_executed_plan(result)


@settings(deadline=None, max_examples=300)
@given(text=st.text(" \n\t\x1c 　ast'.,。1é漢😀"), chunk_chars=st.integers(1, 6))
def test_chunking_preserves_token_ids(vocabulary, library, text, chunk_chars):
    chunked_bpe = replace(vocabulary, chunk_chars=chunk_chars)
    assert chunked_bpe.encode(text) == pack(library.encode_ordinary(text))


def test_text_without_spaces_is_split_at_punctuation():
    assert list(split_at_safe_boundaries("漢字漢字。漢字漢字。", 3)) == [
        "漢字漢字",
        "。漢字漢字",
        "。",
    ]


@pytest.mark.parametrize("run", [" " * 5000, "\n" * 5000, " \n" * 2500, "\n " * 2500])
@pytest.mark.parametrize("end", ["", "word", "!"])
def test_long_whitespace_encoding_matches_tiktoken(vocabulary, library, run, end):
    text = f"start{run}{end}"
    assert replace(vocabulary, chunk_chars=100).encode(text) == pack(
        library.encode_ordinary(text)
    )


def test_whitespace_too_long_for_tiktoken_round_trips(vocabulary):
    text = "a" + " " * 1_200_000 + "b"
    assert vocabulary.decode(vocabulary.encode(text)) == text.encode()


def test_decode_returns_raw_bytes_and_preserves_nulls(spark, vocabulary, library):
    partial_utf8_ids = pack([library.encode_single_token(b"\xc3")])
    df = create_literal_df(spark, [(partial_utf8_ids,), (None,)], "ids binary")
    assert_rows(df.select(decode_token_ids("ids", vocabulary)), [(b"\xc3",), (None,)])


def test_empty_input(spark, vocabulary):
    assert encode_documents(create_documents_df(spark, []), vocabulary).collect() == []
