import random
from collections import Counter
from itertools import combinations

import pytest

from tallyreel.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_documents_df,
    generate_random_words,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_rows


def shingle_set(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def replace_random_words(rng: random.Random, words: list[str], n_edits: int) -> str:
    edit_indices = set(rng.sample(range(len(words)), n_edits))
    return " ".join(
        f"new{rng.random()}" if i in edit_indices else word
        for i, word in enumerate(words)
    )


def corpus() -> list[tuple[int, str | None]]:
    rng = random.Random(3)
    base, passage, sliding, boundary, long = (
        generate_random_words(rng, n) for n in (90, 60, 200, 44, 30_000)
    )
    texts = [
        *[
            None,
            "",
            " \t\n",
            "one two",
            "ONE\ttwo\n",
            "two one",
            "É b",
            "é b",
            "a " * 5,
            "a " * 9,
        ],
        *[" ".join(base)] * 30,
        *(replace_random_words(rng, base, rng.randint(1, 4)) for _ in range(60)),
        *(
            " ".join(generate_random_words(rng, rng.randint(5, 25)) + passage)
            for _ in range(50)
        ),
        *(" ".join(sliding[start : start + 100]) for start in range(0, 100, 10)),
        # 40, 30 and 22 shingles: the first two are exactly at the threshold, the last just below.
        *(" ".join(boundary[:n]) for n in (44, 34, 26)),
        *[
            " ".join(long),
            replace_random_words(rng, long, 100),
            " ".join(long[:15_000] + base * 200),
        ],
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("block_documents", [256, 12, 3])
def test_clusters_match_brute_force_jaccard(spark, block_documents):
    rows = corpus()
    shingles = {doc_id: shingle_set(text) for doc_id, text in rows}
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(shingles.items(), 2)
        if a and 100 * (n_common := len(a & b)) >= 75 * (len(a) + len(b) - n_common)
    ]
    roots = reference_connected_components(shingles, edges)
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, rows), MinHashConfig(block_documents=block_documents)
    )
    assert_rows(
        clusters_df, [(i, len(shingles[i]), roots[i], i == roots[i]) for i in shingles]
    )


def test_drop_near_duplicates_keeps_one_per_cluster_and_preserves_columns(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (9, "A b c"),
        (None, "a b c"),
        (1, None),
        (2, None),
    ]
    rows += [(3, "x y"), (3, "w"), (4, "x y")]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    actual = assert_extra_columns_preserved(drop_near_duplicates(docs_df), docs_df)
    assert Counter(actual) == Counter(
        [(5, "a b c"), (None, "a b c"), (1, None), (2, None), (3, "w")]
    )


def test_empty_input(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_signature_agreement_estimates_jaccard_similarity():
    minhash = MinHashConfig()
    rng = random.Random(4)
    agreements = []
    for _ in range(200):
        words = generate_random_words(rng, 204)
        full_sig, prefix_sig = (
            minhash.minima(minhash.shingles(" ".join(words[:n]))) for n in (204, 154)
        )
        assert set(minhash.band_keys(full_sig)) & set(minhash.band_keys(prefix_sig))
        assert (full_sig == prefix_sig).sum() >= minhash.min_agreement
        agreements.append((full_sig == prefix_sig).mean())
    assert sum(agreements) / len(agreements) == pytest.approx(0.75, abs=0.01)


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        MinHashConfig(threshold=0)
