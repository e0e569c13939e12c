import pytest

from buspulse.llm.licenses import LicenseScanner, license_findings
from tests.comparing import read_table_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    create_documents_from_texts,
    generate_text,
    add_conflicting_columns,
)

# Texts that do not appear verbatim in the templates. The company and project names are fictional.
EXPECTED_LICENSES = {
    "This project is released under the MIT licence, see the file COPYING.": ["MIT"],
    '/*\n * Licensed under the Apache\n * License, Version 2.0 (the "License");\n */\nint main() {}': [
        "Apache"
    ],
    "Widgetlib is distributed under the terms of the GNU Lesser General Public License v2.1.": [
        "LGPL"
    ],
    "Our code is licensed under the GNU General Public License v3.0 or later.": ["GPL"],
    "Photo by Nobody, licensed under CC BY-SA 3.0, via the archive.": ["CC-BY-SA"],
    "Figures are licensed under CC BY 4.0 unless noted.": ["CC-BY"],
    "# SPDX-License-Identifier: BSD-3-Clause": ["BSD"],
    "© Widget AG. ALLE RECHTE VORBEHALTEN!\n\nDocs are licensed under CC BY-NC 4.0.": [
        "CC-BY-NC",
        "proprietary",
    ],
    "She lost her driving license and all her rights.": [],
    "Apache attack helicopters were released to the general public.": [],
    "Licensed under the Widget Community Terms.": [],
    "": [],
    None: [],
}


@pytest.fixture(scope="module")
def scanner(spark):
    return LicenseScanner.fit(
        create_documents_from_texts(
            spark,
            [
                None,
                "",
                "All rights reserved.",
                *(generate_text(seed, 60) for seed in range(50)),
            ],
        )
    )


def test_detects_unseen_notices_without_false_positives(spark, scanner):
    assert {
        row.text: row.licenses
        for row in scanner.scan(
            create_documents_from_texts(spark, list(EXPECTED_LICENSES))
        ).collect()
    } == EXPECTED_LICENSES


def test_prediction_without_notice_text_is_not_confirmed(spark, scanner):
    row = scanner.scan(
        create_documents_from_texts(
            spark, ["We compared it with the Mozilla Public License."]
        )
    ).first()
    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("MPL", False)
    ] and row.licenses == []


def test_handles_edge_case_rows(spark, scanner):
    long_text = (
        "😀 "
        + ".\n".join(generate_text(seed, 30) for seed in range(3_000))
        + ".\nAll rights reserved.\nThe end."
    )
    docs_df = add_conflicting_columns(
        documents(spark, [(1, long_text), (1, long_text), (None, long_text)]),
        "notices",
        "licenses",
    )
    rows = scanner.scan(docs_df).collect()
    assert [
        long_text[notice.start : notice.end] for row in rows for notice in row.notices
    ] == ["All rights reserved."] * 3
    assert_conflicting_columns_preserved(rows)


def test_handles_empty_input(spark):
    docs_df = create_documents_from_texts(spark, [])
    assert LicenseScanner.fit(docs_df).scan(docs_df).collect() == []


def test_license_findings_on_sample_corpus(spark, corpus):
    keywords = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU",
        "MIT": "MIT Li",
        "proprietary": "rights reserved",
    }
    expected = {
        row["doc_id"]: ",".join(
            family for family, keyword in keywords.items() if keyword in row["text"]
        )
        for row in read_table_rows(corpus, "documents")
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.licenses for row in license_findings(spark, corpus).collect()
    } == expected
