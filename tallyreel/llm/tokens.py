"""Tokenize text with a ``tokenizers`` file and pack the token ids into binary columns.

An ``ids`` column holds contiguous little-endian unsigned 32-bit integers. Spark treats it as a
single binary value, and ``numpy.frombuffer(ids, ID_TYPE)`` reads it without a copy.
"""

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyreel.llm.batches import release_memory

ID_TYPE = np.dtype("<u4")

_TEXT_BYTES_AT_ONCE = 20 * 1024 * 1024
_BYTES_PER_STEP = 128 * 1024
_TEXTS_AT_ONCE = 256
_WORDS_PER_CALL = 256
_CALLS_AT_ONCE = 16

# UTF-8 bytes that cannot start whitespace. The four exclusions can start non-ASCII whitespace.
_BEGINS_WORD = np.arange(256) > ord(" ")
_BEGINS_WORD[[0xC2, 0xE1, 0xE2, 0xE3]] = False


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class DocumentEncoder:
    """A tokenizer and end-of-document token id, serialized to the executors with the vocabulary.

    No other special tokens are added, and special token strings in the input are encoded as
    ordinary text.
    """

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def from_file(cls, path: str | Path, end_id: int) -> "DocumentEncoder":
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    @property
    def max_id(self) -> int:
        return max(self.end_id, _token_lengths(self.definition).size - 1)

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, pa.Array]]:
        """Yield document ids and packed token ids for batches of ``doc_id`` and non-null ``text``."""
        end_token = pack([self.end_id])
        for batch in batches:
            for chunk in _split_batch_evenly(batch):
                offset = 0
                for ids in self._encode_texts(chunk["text"].cast(pa.large_string())):
                    terminated = pc.binary_join_element_wise(
                        ids.cast(pa.binary()), end_token, b""
                    )
                    yield chunk["doc_id"].slice(offset, len(ids)), terminated.cast(
                        pa.large_binary()
                    )
                    offset += len(ids)

    def _encode_texts(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield packed token ids in batches of up to ``_TEXTS_AT_ONCE`` texts.

        Byte-level BPE never merges across the space before a word, so each distinct word is
        tokenized once and the results are concatenated for each text.
        """
        tokenizer = _load_tokenizer(self.definition)
        batch_starts = range(0, len(texts), _TEXTS_AT_ONCE)
        if not _is_byte_level(tokenizer):
            for start in batch_starts:
                encodings = _iter_token_ids(
                    tokenizer, texts.slice(start, _TEXTS_AT_ONCE)
                )
                yield pa.array(map(pack, encodings), pa.large_binary())
            return
        words, text_offsets = _dictionary_encode_words(texts)
        # Dictionary encoding builds a large hash table; release its memory before the next step.
        release_memory()
        word_token_ids = self._encode_words(words.dictionary)
        for start in batch_starts:
            bounds = text_offsets[start : start + _TEXTS_AT_ONCE + 1]
            ids, offsets = bytes_and_offsets(
                word_token_ids.take(words.indices[bounds[0] : bounds[-1]])
            )
            yield to_binary_array(ids, offsets[bounds - bounds[0]])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Tokenize words in concatenated chunks, recovering word boundaries from token lengths."""
        data, offsets = bytes_and_offsets(words)
        is_chunk_start = ~_word_start_mask(data)[offsets]
        is_chunk_start[:-1] |= np.diff(offsets) < 2
        is_chunk_start[::_WORDS_PER_CALL] = True
        chunks = to_binary_array(data, offsets[is_chunk_start]).view(pa.large_string())
        ids = np.fromiter(
            chain.from_iterable(
                _iter_token_ids(_load_tokenizer(self.definition), chunks)
            ),
            ID_TYPE,
        )
        token_ends = np.cumsum(_token_lengths(self.definition)[ids])
        return to_binary_array(
            ids, np.searchsorted(token_ends, offsets, "right") * ID_TYPE.itemsize
        )


def pack(ids: list[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a large string or large binary array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from a data buffer and value offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), offsets.size - 1, buffers)


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of all texts and the word offsets bounding each text."""
    data, text_starts = bytes_and_offsets(texts)
    is_start = _word_start_mask(data)
    is_start[text_starts] = True
    word_starts = np.flatnonzero(is_start)
    del is_start
    return to_binary_array(data, word_starts).dictionary_encode(), np.searchsorted(
        word_starts, text_starts
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces followed by non-whitespace, with an extra entry for the end offset."""
    is_start = np.zeros(data.size + 1, bool)
    for start in range(0, data.size, _BYTES_PER_STEP):
        chunk = data[start : start + _BYTES_PER_STEP + 1]
        is_start[start : start + chunk.size - 1] = (
            chunk[:-1] == ord(" ")
        ) & _BEGINS_WORD[chunk[1:]]
    return is_start


def _split_batch_evenly(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    end_offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
    total_bytes = end_offsets.max(initial=0)
    byte_splits = np.linspace(
        0, total_bytes, math.ceil(total_bytes / _TEXT_BYTES_AT_ONCE) + 1
    )[1:-1]
    row_bounds = sorted(
        {0, *np.searchsorted(end_offsets, byte_splits).tolist(), batch.num_rows}
    )
    return (batch.slice(start, end - start) for start, end in pairwise(row_bounds))


def _iter_token_ids(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[list[int]]:
    for start in range(0, len(texts), _CALLS_AT_ONCE):
        batch = texts.slice(start, _CALLS_AT_ONCE).to_pylist()
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            yield encoding.ids


def _is_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is a lossless byte-level BPE using the standard split regex."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.end_of_word_suffix or model.continuing_subword_prefix
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
    )


@lru_cache(maxsize=2)
def _load_tokenizer(definition: str) -> Tokenizer:
    # Disable tokenizer parallelism because Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def _token_lengths(definition: str) -> np.ndarray:
    """Return token lengths indexed by id. In a byte-level vocabulary, one character is one byte."""
    vocabulary = _load_tokenizer(definition).get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths
