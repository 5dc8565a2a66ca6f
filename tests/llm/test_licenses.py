"""Test license scanning. The copyright holders, modified license texts and custom license are fictional."""

import hashlib
import textwrap

from pyspark.sql import functions as F

from skymart.llm.license_texts import FULL_TEXTS
from skymart.llm.licenses import canonical_digest, load_known_licenses, scan_licenses
from tests.comparison import get_query_plan, values
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.made_up import frame

MIT, BSD, APACHE = (FULL_TEXTS[name] for name in ("MIT", "BSD-3-Clause", "Apache-2.0"))
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"

# Each case is an input text followed by the expected licenses, category and is_license_text values.
CASES = [
    (
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2019-21 Zed Quux\r\n\r\n{MIT.upper()}",
        ["MIT"],
        "permissive",
        True,
    ),
    (
        "\n".join(MIT.replace("sublicense", "sub-licence").replace('"', "”").split()),
        ["MIT"],
        "permissive",
        True,
    ),
    (
        textwrap.indent(f"© Zed Quux\n{MIT.replace(' and ', ' & ')}", " * "),
        ["MIT"],
        "permissive",
        True,
    ),
    (
        "Copyright 2001 Quux Ltd. All rights reserved.\n"
        + BSD.replace("HOLDER", "OWNER").replace("\n2.", "\n(b)"),
        ["BSD-3-Clause"],
        "permissive",
        True,
    ),
    (APACHE.replace("http:", "https:"), ["Apache-2.0"], "permissive", True),
    (MIT.replace("free of charge", "for a fee"), [], None, False),
    (f"{MIT}\nNot for use on Sundays.", [], None, False),
    (
        f"{generate_text(1, 50_000)}\nReleased under the MIT License.",
        ["MIT"],
        "permissive",
        False,
    ),
    (
        f"{generate_text(1)}\n\nLicensed under the GNU General\nPublic License, version 3.\n\n",
        ["GPL-3.0"],
        "copyleft",
        False,
    ),
    (
        f"licensed under cc by-nc 4.0\n{generate_text(1)}\n# License: ISC",
        ["CC-BY-NC-4.0", "ISC"],
        "restricted",
        False,
    ),
    (
        f"{generate_text(1)}\nCopyright © 2020 Zed Quux. All Rights Reserved",
        [ALL_RIGHTS_RESERVED],
        "restricted",
        False,
    ),
    ("This text is not released under the MIT License.", [], None, False),
]


def test_matching_ignores_only_cosmetic_differences(spark):
    result_df = scan_licenses(
        documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(CASES)])
    )
    assert "Python" not in get_query_plan(result_df)
    expected = [(doc_id, *case[1:]) for doc_id, case in enumerate(CASES)]
    assert (
        values(result_df, "doc_id", "licenses", "category", "is_license_text")
        == expected
    )


def test_known_licenses_have_no_digest_collisions(spark):
    by_digest = load_known_licenses(spark).groupBy(canonical_digest(F.col("text")))
    assert (
        by_digest.agg(F.count_distinct("license").alias("n")).where("n > 1").collect()
        == []
    )


def test_joins_custom_license_catalog_with_broadcast_disabled(spark, large_data_plans):
    catalog_df = frame(
        spark,
        "license string, category string, text string",
        [("House", "own", "Ask us."), ("No", "", "")],
    )
    docs = documents(
        spark, [(1, "ASK US!"), (2, "All rights reserved\nAsk us"), (3, "")]
    )
    result_df = scan_licenses(docs, catalog_df.union(load_known_licenses(spark)))
    expected = [
        (1, ["House"], "own"),
        (2, [ALL_RIGHTS_RESERVED, "House"], "own"),
        (3, [], None),
    ]
    assert values(result_df, "doc_id", "licenses", "category") == expected


def test_scan_handles_edge_case_documents(odd_docs, no_docs):
    rows = scan_licenses(odd_docs).collect()
    assert len(rows) == len(set(EDGE_CASE_DOCUMENTS))
    assert all(
        (row.licenses, row.category, row.is_license_text) == ([], None, False)
        for row in rows
    )
    assert {row.digest for row in rows if row.doc_id in (1, 2, 3)} == {
        hashlib.sha256().hexdigest()
    }
    assert [row.digest for row in rows if row.doc_id == 10] == [
        hashlib.sha256("kakitué".encode()).hexdigest()
    ]
    assert scan_licenses(no_docs).collect() == []
