"""Byte-level BPE encoding and decoding with ``tiktoken`` and a local rank file."""

import base64
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import regex
import tiktoken
from pyspark.sql import Column, DataFrame

from tallyreel.llm.batches import make_batched_udf, map_rows
from tallyreel.llm.documents import select_id_and_text
from tallyreel.llm.tokens import ID_TYPE, pack

# Pre-tokenization pattern: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions where a SPLIT_PATTERN match always ends: between non-whitespace and whitespace, and
# between a letter or digit and punctuation (needed for scripts without spaces).
_SAFE_BOUNDARY_PATTERN = regex.compile(
    r"(?<=\S)(?=\s)|(?<=[\p{L}\p{N}])(?=[,.;:!?、。，])"
)

# Matches a long whitespace run, ending where SPLIT_PATTERN would. That pattern's lookahead makes
# tiktoken keep backtracking state per character, which overflows its stack at a million characters.
_LONG_WHITESPACE_PATTERN = regex.compile(r"(?<!\s)(\s{1000,}(?!\S))")
_WHOLE_TEXT_PATTERN = r"(?s).+"

_TOKEN_ID_BATCH_SIZE = 65_536


@dataclass(frozen=True)
class ByteBpe:
    """Byte-level BPE tokenizer with no special tokens. Its merge ranks are serialized to tasks.

    Text is split at the first safe boundary after every ``chunk_chars`` characters, which bounds
    memory use during encoding without changing the token IDs.
    """

    ranks: bytes = field(repr=False)
    chunk_chars: int = 32_768

    @classmethod
    def from_file(cls, path: str | Path, chunk_chars: int = 32_768) -> "ByteBpe":
        """Load a rank file with one base64-encoded token and its rank per line."""
        if not 1 <= chunk_chars <= 250_000:
            raise ValueError(
                f"chunk_chars must be from 1 to 250,000, not {chunk_chars}."
            )
        return cls(Path(path).read_bytes(), chunk_chars)

    def encode(self, text: str) -> bytes:
        return b"".join(
            map(self._encode_chunk, split_at_safe_boundaries(text, self.chunk_chars))
        )

    def decode(self, ids: bytes | None) -> bytes | None:
        """Decode packed IDs to raw bytes, since a token sequence may start or end mid-character."""
        if ids is None:
            return None
        encoding = _build_encoding(self.ranks, SPLIT_PATTERN)
        token_ids = np.frombuffer(ids, ID_TYPE)
        return b"".join(
            encoding.decode_bytes(
                token_ids[start : start + _TOKEN_ID_BATCH_SIZE].tolist()
            )
            for start in range(0, token_ids.size, _TOKEN_ID_BATCH_SIZE)
        )

    def _encode_chunk(self, chunk: str) -> bytes:
        parts = (
            _LONG_WHITESPACE_PATTERN.split(chunk)
            if len(chunk) > 2 * self.chunk_chars
            else [chunk]
        )
        patterns = (SPLIT_PATTERN, _WHOLE_TEXT_PATTERN)
        return b"".join(
            pack(_build_encoding(self.ranks, patterns[i % 2]).encode_ordinary(part))
            for i, part in enumerate(parts)
        )


def encode_documents(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Tokenize each document in full, returning ``doc_id``, ``n_tokens`` and packed ``ids``.

    Null text is treated as empty and produces no tokens. Rows are processed independently without
    a shuffle, so null and duplicate document IDs pass through.
    """

    def encode_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            ids = tokenizer.encode(text)
            yield doc_id, len(ids) // ID_TYPE.itemsize, ids

    return map_rows(
        select_id_and_text(docs),
        encode_rows,
        "doc_id bigint, n_tokens bigint, ids binary",
    )


def decode_token_ids(ids: Column | str, tokenizer: ByteBpe) -> Column:
    """Decode packed token IDs to bytes. Nulls are preserved; an unknown ID fails the job."""
    return make_batched_udf(tokenizer.decode, "binary")(ids)


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split text into chunks whose concatenated token IDs equal those of the full text."""
    start = 0
    while start + chunk_chars < len(text):
        boundary = _SAFE_BOUNDARY_PATTERN.search(text, start + chunk_chars)
        if boundary is None:
            break
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


@lru_cache(maxsize=4)
def _build_encoding(rank_lines: bytes, pattern: str) -> tiktoken.Encoding:
    pairs = map(bytes.split, filter(None, rank_lines.splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
