import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyreel.llm import tokens
from tallyreel.llm.tokens import DocumentEncoder, pack, tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS


def encode(encoder: DocumentEncoder, texts: list[str]) -> list[bytes]:
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    return [
        ids for _, packed in encoder.encode(iter([batch])) for ids in packed.to_pylist()
    ]


@settings(deadline=None, max_examples=500)
@given(texts=st.lists(st.text("   \n\t\x1c  　ast'.1é—漢😀"), max_size=6))
@example(texts=EDGE_CASE_TEXTS[1:])
@example(texts=["a\n", " ", "b", " ", " c"])
def test_deduplicated_word_encoding_matches_full_text_encoding(
    encoder, plain_ids, texts
):
    assert encode(encoder, texts) == [pack(plain_ids(text)) for text in texts]


def test_encodes_large_batch_in_chunks(encoder, plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_TEXT_BYTES_AT_ONCE", 50)
    texts = EDGE_CASE_TEXTS[1:] * 2
    assert encode(encoder, texts) == [pack(plain_ids(text)) for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = tokenizer_path("word_bpe_49k.json")
    texts = ["Hello  World's end", ""]
    encodings = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    expected = [pack([*encoding.ids, 7]) for encoding in encodings]
    assert encode(DocumentEncoder.from_file(path, end_id=7), texts) == expected
