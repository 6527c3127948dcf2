import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyreel.llm.line_dedup import (
    LineDedupConfig,
    drop_common_blocks,
    find_common_blocks,
    line_dedup_report,
)
from tallyreel.llm.patience import patience_diff
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows

A, B, C, D, E = (f"This is the long line called {letter}." for letter in "ABCDE")


def join_lines(*lines: str) -> str:
    return "\n".join(lines)


@given(st.lists(st.integers(0, 9)), st.lists(st.integers(0, 9)))
def test_patience_diff_matches_equal_items_in_order(left, right):
    pairs = patience_diff(left, right)
    assert all(left[i] == right[j] for i, j in pairs)
    assert all(i < k and j < m for (i, j), (k, m) in pairwise(pairs))
    assert len(patience_diff(left, left)) == len(left)


def test_patience_diff_anchors_on_unique_items():
    assert patience_diff("a}}}b", "c}}}ad") == [(0, 4)]
    assert patience_diff("xabcy", "zcabw") == [(1, 2), (2, 3)]
    assert patience_diff("1a.b.2", "3a.b.4") == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_find_common_blocks_returns_line_range_and_source(spark):
    rows = [
        (1, join_lines("Title", A, "ok", B, C)),
        (2, join_lines(D, A, "", "ok", f"  {B}\r", E, C)),
    ]
    blocks_df = find_common_blocks(create_documents_df(spark, rows)).drop("text_hash")
    assert_rows(blocks_df, [(2, 1, 4, 1, 1), (2, 6, 6, 1, 4)])


def test_removes_duplicate_blocks_from_later_documents_only(spark):
    rows = [
        (1, join_lines("Menu", A, "ok", B, C, C)),
        (2, join_lines("Menu", A, "ok", B, D)),
        (3, join_lines("ok", E, "Menu")),
        (4, join_lines(C, "own", A, "ok", B, "own", D, C)),
        (5, join_lines("Menu", A, "ok", B, C, C)),
        (5, join_lines(A, "second text of five")),
        *[(6, None), (7, ""), (8, "\n \n"), (None, A)],
    ]
    expected = [
        (1, rows[0][1], 0, []),
        (2, D, 4, [1]),
        (3, rows[2][1], 0, []),
        (4, join_lines("own", "own"), 6, [1, 2]),
        (5, "", 6, [1]),
        (5, "second text of five", 1, [1]),
        *((*row, 0, []) for row in rows[6:]),
    ]
    assert_rows(
        line_dedup_report(with_conflicting_columns(create_documents_df(spark, rows))),
        expected,
    )


@pytest.mark.parametrize("max_rare_holders", [2, 1000])
def test_keeps_long_lines_only_in_first_containing_document(
    spark, large_scale, max_rare_holders
):
    rng = random.Random(5)
    pool = [f"Line number {number} of the pool" for number in range(20_000)]
    texts = [
        pool,
        *([A, *rng.choices(pool[::40], k=4), f"{B} {i % 90}"] for i in range(300)),
    ]
    texts.append(pool[::-1])
    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        expected.append(
            (doc_id, join_lines(*(line for line in text if line not in seen)))
        )
        seen.update(text)
    docs_df = create_documents_df(spark, enumerate(join_lines(*text) for text in texts))
    report_df = line_dedup_report(
        docs_df, LineDedupConfig(max_rare_holders=max_rare_holders)
    )
    assert_rows(report_df.select("doc_id", "text"), expected)


def test_removes_duplicate_blocks_of_short_lines_regardless_of_context(spark):
    verse = [f"row {number} of verse" for number in range(15)]
    texts = [
        join_lines("Songs", *verse, "End"),
        join_lines("Poems", *verse, "Bye"),
        join_lines(A, *verse[3:], B),
    ]
    texts += [
        texts[0],
        join_lines("Hi", "there"),
        join_lines("Hi", "there"),
        join_lines("Hi", "there", C),
    ]
    expected = [
        (0, texts[0], 0, []),
        (1, join_lines("Poems", "Bye"), 15, [0]),
        (2, join_lines(A, B), 12, [0]),
        (3, "", 17, [0]),
        (4, texts[4], 0, []),
        (5, "", 2, [4]),
        (6, texts[6], 0, []),
    ]
    assert_rows(
        line_dedup_report(create_documents_df(spark, enumerate(texts))), expected
    )


def test_removes_short_headers_and_footers_but_keeps_incidental_duplicates(spark):
    bodies = [
        join_lines(f"{A} {number}", "}", f"{B} {number}", f"{C} {number}")
        for number in range(70)
    ]
    texts = [
        join_lines(f"Page {number}", "Home", body, "Imprint")
        for number, body in enumerate(bodies)
    ]
    expected = [
        texts[0],
        *(join_lines(f"Page {number}", bodies[number]) for number in range(1, 70)),
    ]
    report_df = line_dedup_report(create_documents_df(spark, enumerate(texts)))
    assert_rows(report_df.select("doc_id", "text"), list(enumerate(expected)))


@pytest.mark.parametrize("max_rare_holders", [2, 1000])
def test_removes_exactly_the_duplicate_spans_meeting_min_chars(spark, max_rare_holders):
    rng = random.Random(6)
    config = LineDedupConfig(max_rare_holders=max_rare_holders, edge_lines=0)
    pool = ["x", "ok", "else:", "a b c d", "return it", "nineteen characters", A]
    texts = [rng.choices(pool, k=rng.randint(12, 25)) for _ in range(60)]
    texts += [["y"] * 20, ["z", *["y"] * 19], ["y"] * 45]
    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        spans = combinations(range(len(text) + 1), 2)
        long_spans = [
            (i, j) for i, j in spans if len("".join(text[i:j])) >= config.min_chars
        ]
        removed = {
            index
            for i, j in long_spans
            if tuple(text[i:j]) in seen
            for index in range(i, j)
        }
        expected.append(
            (
                doc_id,
                join_lines(*(line for i, line in enumerate(text) if i not in removed)),
            )
        )
        seen.update(tuple(text[i:j]) for i, j in long_spans)
    report_df = line_dedup_report(
        create_documents_df(spark, enumerate(join_lines(*text) for text in texts)),
        config,
    )
    assert_rows(report_df.select("doc_id", "text"), expected)


def test_drop_common_blocks_removes_emptied_documents_and_preserves_columns(spark):
    rows = [
        (1, A),
        (1, A),
        (2, join_lines(A, "")),
        (3, join_lines(A, B)),
        (3, join_lines(A, B)),
    ]
    rows += [(4, None), (5, "")]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    actual = assert_extra_columns_preserved(drop_common_blocks(docs_df), docs_df)
    assert Counter(actual) == Counter(
        [(1, A), (1, A), (3, B), (3, B), (4, None), (5, "")]
    )


def test_empty_input(spark):
    assert line_dedup_report(create_documents_df(spark, [])).collect() == []
