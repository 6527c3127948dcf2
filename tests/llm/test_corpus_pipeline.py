"""Corpus pipeline tests. The toxic text and email address in the test data are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyreel.llm.tokens import ID_TYPE
from tallyreel.sources.literals import create_literal_df
from tallyreel.sources.stored import VersionedTable
from tests.llm.support import generate_random_words, with_conflicting_columns


def write_tables(spark, folder, rows):
    doc_rows = [
        (doc_id, text, None, "web", text and len(text) or None) for doc_id, text in rows
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    docs = with_conflicting_columns(create_literal_df(spark, doc_rows, schema))
    docs.write.parquet(f"{folder}/documents.parquet")
    create_literal_df(spark, [], "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return docs


def test_applies_all_stages_and_skips_them_on_rerun(
    spark, tmp_path, encoder, monkeypatch
):
    rng = random.Random(12)
    text_a, text_b, long_text = (
        " ".join(generate_random_words(rng, n)) for n in (100, 100, 20_000)
    )
    rows = [
        (1, text_a),
        (2, "You stupid idiot."),
        (3, text_a),
        (4, f"{text_a}\n{text_b}"),
    ]
    rows += [
        (5, f"{text_a} more"),
        (6, "Ask jo@example.com"),
        (7, None),
        (8, ""),
        (None, text_a),
    ]
    rows += [(9, long_text), (9, long_text)]
    docs = write_tables(spark, tmp_path, rows)
    sequences = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()

    expected_counts = Counter(doc_id for doc_id, _ in rows)
    dropped_ids_by_stage = {
        "toxicity": [2],
        "line_dedup": [3],
        "near_dedup": [5, 9],
        "pii": [],
    }
    for stage, dropped_ids in dropped_ids_by_stage.items():
        stage_df = VersionedTable(spark, f"{tmp_path}/out/{stage}").read()
        expected_counts -= Counter(dropped_ids)
        assert stage_df.dtypes == docs.dtypes
        assert Counter(row.doc_id for row in stage_df.collect()) == expected_counts
    final_docs = {row.doc_id: row for row in stage_df.collect()}
    assert (final_docs[4].text, final_docs[4].n_chars) == (text_b, len(text_b))
    assert "example" not in final_docs[6].text

    tokenizer = Tokenizer.from_str(encoder.definition)
    for doc_id, row in final_docs.items():
        chunks = sorted(
            (chunk.start, chunk.ids) for chunk in sequences if chunk.doc_id == doc_id
        )
        *ids, end_id = np.frombuffer(
            b"".join(ids for _, ids in chunks), ID_TYPE
        ).tolist()
        assert (tokenizer.decode(ids), end_id) == (row.text or "", 0)

    stub_stages = [
        (name, lambda *_: pytest.fail("ran again"))
        for name, _ in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stub_stages)
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count() == len(
        sequences
    )


def test_empty_input(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
