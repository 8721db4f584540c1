"""Tests for license scanning against the brute-force Dice coefficient of every text-template pair."""

import random
import re
from itertools import pairwise

import pytest

from loadstone.llm.license_templates import LICENSE_TEXTS, build_standard_templates
from loadstone.llm.licenses import scan_licenses
from tests.comparison import assert_rows_equal
from tests.llm.corpora import corpus, documents, generate_prose, words
from tests.samples import get_physical_plan


def dice(left_words, right_words):
    a = set(pairwise(left_words))
    b = set(pairwise(right_words))
    return 2 * len(a & b) / (len(a) + len(b))


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_length_filter_preserves_all_matches(spark, threshold):
    rng = random.Random(1)
    templates = {
        f"size{size:03}": words(size, size) for size in (2, 3, 5, 7, 13, 40, 200)
    }
    texts = []
    for doc_id in range(300):
        template = rng.choice(list(templates.values()))
        num_removed, num_added = (
            rng.choice([0, 0, 1, 2, len(template) // 3, len(template) // 2])
            for _ in range(2)
        )
        texts.append(template[num_removed:] + words(f"more {doc_id}", num_added))

    expected = []
    for doc_id, text in enumerate(texts):
        best_score, name = max(
            (dice(text, template), name) for name, template in templates.items()
        )
        expected.append(
            (doc_id, name, best_score)
            if best_score >= threshold
            else (doc_id, None, 0.0)
        )
    template_rows = [(name, " ".join(template)) for name, template in templates.items()]
    assert_rows_equal(
        scan_licenses(
            corpus(spark, map(" ".join, texts)), template_rows, threshold
        ).drop("licenses"),
        expected,
    )


def test_each_standard_template_matches_its_own_license(spark):
    names, template_texts = zip(*build_standard_templates())
    result_df = scan_licenses(corpus(spark, template_texts)).drop("licenses")
    assert_rows_equal(
        result_df, [(doc_id, name, 1.0) for doc_id, name in enumerate(names)]
    )


def test_detects_license_notices_headers_and_files_regardless_of_formatting(spark):
    header = "\n".join(f"# {line}" for line in LICENSE_TEXTS["GPL-2.0"].splitlines())
    rows = [
        (1, f"{generate_prose(1, 30_000)}\nLicensed under CC BY-NC 4.0."),
        (
            2,
            f"{generate_prose(2, 40)} RELEASED UNDER THE MIT LICENCE. {generate_prose(3, 40)}\nAll rights reserved",
        ),
        (3, f"{header}\n\nimport os\n{generate_prose(4, 500)}"),
        (
            4,
            "Copyright (c) 2020 A Made-up Holder\n\n"
            + LICENSE_TEXTS["BSD-3-Clause"].replace("holder", "owner"),
        ),
        (5, "The MIT campus is released under no such terms. Licensed under duress."),
        *[(6, None), (7, ""), (None, "Released under the ISC License")] * 2,
    ]
    result_df = scan_licenses(documents(spark, *rows))
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop",
        get_physical_plan(result_df),
    )
    expected = {
        1: ["CC-BY-NC-4.0"],
        2: ["LicenseRef-All-Rights-Reserved", "MIT"],
        3: ["GPL-2.0"],
        4: ["BSD-3-Clause"],
    }
    assert dict(result_df.select("doc_id", "licenses").collect()) == {
        **expected,
        5: [],
        6: [],
        7: [],
        None: ["ISC"],
    }


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(documents(spark)).isEmpty()
