"""Tests that license templates match within other text and modified notices are unconfirmed. Notices are synthetic."""

import random
import re

import pytest

from tests.llm.corpus import (
    join_words,
    generate_words,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import evaluate, read_table_rows
from wardline.llm import licenses
from wardline.llm.jobs import license_scan
from wardline.llm.license_templates import (
    LICENSE_KEYWORDS,
    LICENSE_EXCERPTS,
    standard_templates,
)
from wardline.llm.licenses import license_notices, scan_licenses

SAMPLE_LINES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "all-rights-reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def extract_notices(spark, texts):
    return evaluate(spark, license_notices, "text string", texts)


def get_confirmed_licenses(spark, texts):
    return [
        [notice.license for notice in notices if notice.is_confirmed]
        for notices in extract_notices(spark, texts)
    ]


def fill_template(template):
    placeholders = {
        "<holder>": "the Made-Up Works, Inc.",
        "<number>": "\n 2.",
        "<expression>": "Zlib",
    }
    return re.sub("<[a-z]+>", lambda match: placeholders[match[0]], template)


def test_each_template_matches_only_its_own_license(spark):
    cases = [
        (
            fill_template(
                f"{join_words(generate_words(template, padding_words))}\nReleased {template}.\n{join_words(generate_words(0, padding_words))}"
            ),
            [fill_template(name)],
        )
        for name, template in standard_templates()
        for padding_words in (0, 4, 300)
    ]
    assert get_confirmed_licenses(spark, [text for text, _ in cases]) == [
        names for _, names in cases
    ]


def test_compression_prefilter_confirms_same_notices_as_brute_force():
    class BruteForceScanner(licenses._Scanner):
        def _winners(self, words, position):
            return [(template, 0) for template in self.templates]

    rng = random.Random(0)
    templates = standard_templates()
    scanners = [
        scanner_cls(templates, LICENSE_KEYWORDS)
        for scanner_cls in (licenses._Scanner, BruteForceScanner)
    ]
    total_confirmed = 0
    for case in range(1000):
        words = []
        for _, template in rng.sample(templates, rng.randint(1, 3)):
            words += [
                *generate_words((case, template), rng.choice([0, 0, 2, 200])),
                *fill_template(template).split(),
            ]
        text = rng.choice([" ", "\n# "]).join(
            word for word in words if rng.random() > 0.01
        )
        actual, expected = (
            [notice[:4] for notice in scanner.scan(text) if notice.is_confirmed]
            for scanner in scanners
        )
        assert actual == expected
        total_confirmed += len(expected)
    assert total_confirmed > 1500


def test_modified_license_grant_is_not_confirmed(spark):
    disclaimer = 'THE SOFTWARE IS PROVIDED "AS IS"'
    texts = [
        LICENSE_EXCERPTS["MIT"].replace("without restriction", "for personal use only"),
        LICENSE_EXCERPTS["MIT"].replace("and/or sell", ""),
        LICENSE_EXCERPTS["MIT"].replace("associated", "related"),
        f"{LICENSE_EXCERPTS['MIT']} It shall be used for good only.\n\n{disclaimer}",
        f"{fill_template(LICENSE_EXCERPTS['BSD-2-Clause'])}\n3. Military use is forbidden.",
        "This isn’t licensed under the MIT License.",
        "It cannot be used, copied or distributed under the MIT License.",
        "This is not\nlicensed under the MIT License.",
        "License: MIT-0",
    ]
    confirmed_flags = [
        [notice.is_confirmed for notice in notices]
        for notices in extract_notices(spark, texts)
    ]
    assert confirmed_flags == [[False]] * len(texts)
    unmodified = {
        f"{fill_template(LICENSE_EXCERPTS[name])}\n *\n * {disclaimer}": [name]
        for name in ("MIT", "BSD-2-Clause", "BSD-4-Clause")
    }
    assert get_confirmed_licenses(spark, list(unmodified)) == list(unmodified.values())


def test_parses_compound_spdx_expression(spark):
    expression = "MIT AND (GPL-3.0-only OR GPL-2.0+ WITH Classpath-exception-2.0)"
    row = scan_licenses(
        create_texts_df(spark, {1: f"/* SPDX-License-Identifier: {expression} */"})
    ).first()
    assert row.licenses == [
        "GPL-2.0+ WITH Classpath-exception-2.0",
        "GPL-3.0-only",
        "MIT",
    ]
    assert [notice.license for notice in row.notices] == [expression]


def test_confirms_notices_with_minor_variations(spark):
    cases = {
        "# LICENCED UNDER THE TERMS OF THE\n# MIT LICENCE": ["MIT"],
        "under the GNU Lesser General Public License v2.1": ["LGPL-2.1"],
        "(c) Nobody. All rights\n * reserved. Licensed under CC-BY-SA 4.0": [
            "all-rights-reserved",
            "CC-BY-SA-4.0",
        ],
        "      GNU GENERAL PUBLIC LICENSE\n       Version 3, 29 June 2007\n\n Copyright": [
            "GPL-3.0"
        ],
        "   Apache License\n  Version 2.0, January 2004\n": ["Apache-2.0"],
        "Private: no\nLicense: CC BY-NC 4.0": ["CC-BY-NC-4.0"],
        "No part may be copied, all rights reserved": ["all-rights-reserved"],
        "Do not sell. Licensed under the Apache License 2.0.": ["Apache-2.0"],
    }
    assert get_confirmed_licenses(spark, list(cases)) == list(cases.values())


def test_material_differences_are_reported_and_not_confirmed(spark):
    cases = {
        "This is not licensed under the MIT License.": ("", "not"),
        "Licensed under the Apache License, Version 1.1.": ("2.0", ""),
        LICENSE_EXCERPTS["MIT"].replace("is hereby", "is not hereby"): ("", "not"),
    }
    for (notice,), differences in zip(
        extract_notices(spark, list(cases)), cases.values(), strict=True
    ):
        assert (
            not notice.is_confirmed
            and (notice.missing_words, notice.added_words) == differences
        )


def test_keyword_alone_is_not_a_notice(spark):
    assert (
        extract_notices(
            spark,
            ["She got her driving licence at MIT.", "license", "_cc0", "public domain"],
        )
        == [[]] * 4
    )


def test_notice_offsets_at_end_of_long_text(spark):
    text = (
        "😀İ " + join_words(generate_words("long", 200_000)) + " All rights reserved."
    )
    ((notice,),) = extract_notices(spark, [text])
    assert (
        text[notice.start : notice.end] == "All rights reserved"
        and notice.bytes_saved > 0
    )


def test_sample_documents(spark, sample_data):
    licenses_by_doc = {
        row.doc_id: row.licenses for row in license_scan(spark, sample_data).collect()
    }
    assert any(licenses_by_doc.values())
    assert licenses_by_doc == {
        row["doc_id"]: sorted(
            name for line, name in SAMPLE_LINES.items() if line in row["text"]
        )
        for row in read_table_rows(sample_data, "documents")
    }


def test_custom_templates_break_ties_by_order_and_require_keyword(spark):
    docs = create_texts_df(spark, {1: "Shared under the Teapot Licence of 1999"})
    tied_templates = [
        (name, "under the Teapot License of 1999")
        for name in ("teapot", "kettle", "urn")
    ]
    assert scan_licenses(docs, tied_templates).first().licenses == ["teapot"]
    with pytest.raises(ValueError, match="cue"):
        scan_licenses(docs, [("silent", "do as you like")])


def test_edge_case_rows_and_empty_table(spark):
    rows = [(None, "All rights reserved."), (1, None), (2, ""), (2, "")]
    scanned_df = (
        scan_licenses(with_conflicting_columns(create_texts_df(spark, rows)))
        .drop("notices")
        .orderBy("doc_id")
    )
    assert scanned_df.collect() == [
        (None, ["all-rights-reserved"]),
        (1, []),
        (2, []),
        (2, []),
    ]
    assert scan_licenses(create_texts_df(spark, {})).collect() == []
