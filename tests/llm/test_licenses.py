import pytest

from claimtally.llm.license_notices import UNKNOWN, Notice, standard_notices
from claimtally.llm.licenses import (
    classify_license_paragraphs,
    scan_licenses,
    train_license_model,
)
from claimtally.llm.queries import document_licenses
from tests.llm.corpus import column, make_documents, generate_prose, with_extra_columns
from tests.support import rows

MIT = "Released under the MIT License."

# Examples excluded from the training data. The names in them are fictional.
HELD_OUT = {
    "Copyright 2021 Example Ltd - ALL RIGHTS RESERVED": "proprietary",
    '# Licensed under the Apache License,\n# Version 2.0 (the "License");': "apache",
    "Our code is released under an MIT license, see the notes.": "mit",
    "These photos are licensed under CC BY-SA 4.0 unless noted.": "cc-by-sa",
    "Photos licensed under CC BY 4.0 by Example.": "cc-by",
    "Licensed under CC BY-NC-SA 4.0!": "cc-by-nc",
    "The library is distributed under the terms of the GNU Lesser General Public License, v2.1.": "lgpl",
    "// SPDX-License-Identifier: GPL-2.0-or-later": "gpl",
    "This work is licensed under the Frobnitz License.": UNKNOWN,
    "My fishing license expired, so I studied at MIT.": UNKNOWN,
    "The Apache helicopter was released for service.": UNKNOWN,
    "Tables are reserved, and all guests know their rights.": UNKNOWN,
    "Wir fahren mit dem Rad.": UNKNOWN,
}


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a corpus in which a third of the paragraphs are license notices."""
    return train_license_model(
        make_documents(
            spark,
            [generate_prose(n) if n % 3 else MIT for n in range(300)] + [None, ""],
        )
    )


def test_classifies_all_standard_notices(spark, model):
    notices = standard_notices()
    licenses_df = scan_licenses(
        make_documents(spark, [notice.text for notice in notices]), model
    )
    assert column(licenses_df, "license") == [notice.family for notice in notices]


def test_classifies_held_out_examples(spark, model):
    actual = column(
        scan_licenses(make_documents(spark, list(HELD_OUT)), model), "license"
    )
    assert dict(zip(HELD_OUT, actual, strict=True)) == HELD_OUT


def test_prediction_without_template_match_is_unknown(spark, model):
    licenses_df = scan_licenses(
        make_documents(spark, ["I prefer the Mozilla Public License to others."]), model
    )
    assert rows(licenses_df, "license", "families", "unconfirmed") == [
        (UNKNOWN, [], ["mpl"])
    ]


def test_classifies_paragraphs_independently(spark, model):
    docs_df = make_documents(
        spark,
        [
            f"{generate_prose(1)}\n{MIT}\r\n\r\nNo full stop here\n\nAll rights reserved."
        ],
    )
    actual = rows(
        classify_license_paragraphs(docs_df, model),
        "paragraph",
        "family",
        "similarity",
        "confirmed",
    )
    assert actual == [(1, "mit", 1.0, True), (3, "proprietary", 1.0, True)]
    assert rows(scan_licenses(docs_df, model), "families") == [
        (["mit", "proprietary"],)
    ]


def test_reports_all_licenses_in_paragraph(spark, model):
    gpl, lgpl = (
        f"Licensed under the GNU {name} Public License."
        for name in ("General", "Lesser General")
    )
    cases = {
        "All rights reserved. Licensed under the Apache License, Version 2.0.": [
            "apache",
            "proprietary",
        ],
        "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: Apache-2.0": [
            "apache",
            "mit",
        ],
        f"{generate_prose(1)} {MIT} {generate_prose(2)} {lgpl} All rights reserved.": [
            "lgpl",
            "mit",
            "proprietary",
        ],
        f"{gpl} {lgpl}": ["gpl", "lgpl"],
        "Released under the CC BY-ND. Distributed under the terms of the GNU General Public License.": [
            "cc-by-nd",
            "gpl",
        ],
    }
    assert column(
        scan_licenses(make_documents(spark, list(cases)), model), "families"
    ) == list(cases.values())


def test_notice_does_not_match_similarly_worded_families(spark, model):
    cases = {notice.text: notice.family for notice in standard_notices()} | HELD_OUT
    actual = column(
        scan_licenses(make_documents(spark, list(cases)), model), "families"
    )
    assert actual == [
        [] if family == UNKNOWN else [family] for family in cases.values()
    ]


def test_bigrams_skip_only_stop_words(spark, model):
    texts = [
        "ALL, of the rights -- reserved",
        "All rights zebra reserved",
        "Tall rights reserved",
        "rights " * 50_000,
    ]
    confirmed_df = classify_license_paragraphs(
        make_documents(spark, texts), model
    ).filter("confirmed")
    assert rows(confirmed_df, "doc_id", "family", "similarity") == [
        (0, "proprietary", 5 / 5),
        (1, "proprietary", 4 / 5),
    ]


def test_handles_edge_case_rows(spark, model):
    data = [
        (1, None),
        (2, ""),
        (3, f"{generate_prose(1, 100_000)} {MIT}"),
        (4, MIT),
        (4, MIT),
        (5, MIT),
        (None, MIT),
    ]
    docs_df = with_extra_columns(
        spark.createDataFrame(data, "doc_id long, text string"),
        "family",
        "paragraph",
        "gram",
    )
    actual = rows(scan_licenses(docs_df, model), "doc_id", "license", "probability")
    assert [row[1] for row in actual] == ["mit", UNKNOWN, UNKNOWN, "mit", "mit", "mit"]
    assert 0.9 < actual[4][2] == actual[5][2] <= 1
    assert rows(scan_licenses(docs_df.limit(0), model)) == []


def test_learns_custom_notices_with_empty_corpus(spark):
    model = train_license_model(
        make_documents(spark, []),
        [Notice("house", "Internal use only, do not circulate.")],
    )
    docs_df = make_documents(spark, ["INTERNAL USE ONLY - do not circulate", MIT])
    assert column(scan_licenses(docs_df, model), "license") == ["house", UNKNOWN]


def test_sample_licenses_match_substring_search_without_python_udfs(spark, samples):
    family_by_marker = {
        "Apache L": "apache",
        "BY-NC": "cc-by-nc",
        "GNU G": "gpl",
        "MIT L": "mit",
        "rights res": "proprietary",
    }
    texts = column(
        spark.read.parquet(str(samples / "sf0.01" / "documents.parquet")), "text"
    )
    licenses_df = document_licenses(spark, str(samples / "sf0.01"))
    assert column(licenses_df, "families") == [
        [family_by_marker[marker] for marker in family_by_marker if marker in text]
        for text in texts
    ]
    assert "Python" not in licenses_df._jdf.queryExecution().executedPlan().toString()
