import random
import re

import pytest

from tallyreel.llm.license_notices import LicenseTemplate
from tallyreel.llm.licenses import find_matching_blocks, scan_licenses
from tests.llm.support import create_documents_df, with_conflicting_columns
from tests.support import assert_rows, get_executed_plan

WRAPPED_AND_REWORDED = """ * Redistribution and use in source and object forms, with or
 * without modification, are permitted provided that the
 * following conditions are met:"""


@pytest.mark.parametrize("containment", [0.5, 0.7, 1])
def test_candidate_filters_preserve_all_matches(spark, containment):
    rng = random.Random(10)
    words = [f"w{i}" for i in range(30)]
    weights = [1 / (i + 1) for i in range(30)]
    template_word_sets = [
        set(rng.choices(words, weights, k=rng.randint(1, 14))) for _ in range(15)
    ]
    doc_blocks = [
        [rng.choices(words, weights, k=rng.randint(1, 25)) for _ in range(3)]
        for _ in range(60)
    ]
    expected = [
        (doc_id, block_index, template_id, str(template_id), score)
        for doc_id, blocks in enumerate(doc_blocks)
        for block_index, block in enumerate(blocks)
        for template_id, word_set in enumerate(template_word_sets)
        if (score := len(word_set.intersection(block)) / len(word_set)) >= containment
    ]
    docs = create_documents_df(
        spark, enumerate(".\n".join(map(" ".join, blocks)) for blocks in doc_blocks)
    )
    templates = [
        LicenseTemplate(str(i), "all", " ".join(word_set))
        for i, word_set in enumerate(template_word_sets)
    ]
    assert_rows(find_matching_blocks(docs, templates, containment), expected)


def test_detects_license_phrases_and_templates(spark):
    lgpl_notice = "Licensed under the GNU Lesser General Public License"
    license_mentions = "MIT\nLicense, mit-license; Apache_LICENSE"
    cases = [
        ((1, license_mentions), (6, 3, 0, 4, "apache,mit", "apache,mit", 1)),
        (
            (2, "submit license, MİT license, mit license mit"),
            (6, 0, None, None, "", "", 0),
        ),
        (
            (3, f"Intro.\n{WRAPPED_AND_REWORDED}"),
            (22, 0, None, None, "", "bsd", 18 / 19),
        ),
        ((4, "Licensed under CC BY-NC 4.0."), (7, 0, None, None, "", "cc-by-nc", 1)),
        ((5, lgpl_notice), (8, 1, 5, 5, "gpl", "gpl,lgpl", 1)),
        (
            (6, "All of us.\nHave rights.\n\nSeats reserved"),
            (7, 0, None, None, "", "", 0),
        ),
        (
            (7, "word " * 100_000 + "mit license"),
            (100_002, 1, 100_000, 100_000, "mit", "mit", 1),
        ),
        ((8, None), (0, 0, None, None, "", "", 0)),
        ((8, ""), (0, 0, None, None, "", "", 0)),
        *[
            (
                (None, "All rights reserved"),
                (3, 0, None, None, "", "all-rights-reserved", 1),
            )
        ]
        * 2,
    ]
    result = scan_licenses(
        with_conflicting_columns(create_documents_df(spark, [row for row, _ in cases]))
    )
    assert_rows(result, [(row[0], *expected) for row, expected in cases])
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(result)
    )


def test_empty_input(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="at least one word"):
        scan_licenses(
            create_documents_df(spark, []), [LicenseTemplate("none", "none", "...")]
        )
