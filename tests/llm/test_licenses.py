"""Tests that license scans match full texts and notices across variants, with no false positives."""

import re
import textwrap
from importlib import resources

from skyledger.llm import jobs
from skyledger.llm.known_licenses import known_licenses, read_licenses
from skyledger.llm.licenses import scan_licenses
from tests.support import final_plan, collect_rows

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
NOTICES = {
    "All rights reserved.": ALL_RIGHTS_RESERVED,
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


def run_license_scan(spark, texts, licenses_df=None):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    result = scan_licenses(
        docs.selectExpr("*", "1 AS license", "2 AS digest", "3 AS id"), licenses_df
    )
    return [list(map(tuple, row.matches)) for row in result.orderBy("doc_id").collect()]


def test_detects_notices_in_sample_documents(spark, corpus_dir, documents):
    result = jobs.document_licenses(spark, corpus_dir)
    assert "Python" not in final_plan(result)
    assert dict(collect_rows(result.select("doc_id", "licenses"))) == {
        doc_id: sorted(
            {NOTICES[line] for line in doc["text"].split("\n") if line in NOTICES}
        )
        for doc_id, doc in documents.items()
    }


def test_full_text_variants(spark):
    mit = (
        known_licenses(spark)
        .where("license = 'MIT' AND text LIKE '\nPerm%'")
        .first()
        .text
    )
    # The copyright holders are fictional.
    with_header = f"The MIT Licence\n\nCopyright (c) 2020 Someone\n© Other. All rights reserved.\n{mit}"
    wrapped = textwrap.indent(textwrap.fill(mit, 22), " * ").replace("\n", "\r\n")
    respelled = mit.upper().replace("SUBLICENSE", "SUB-LICENCE").replace(" AND ", " & ")
    altered = mit.replace("free of charge", "for a fee")
    texts = [
        with_header,
        wrapped,
        respelled,
        altered,
        mit[:-40],
        f"Read me.\n{mit}\nThanks.",
    ]
    full_match = [(1, "text", "MIT")]
    assert run_license_scan(spark, texts) == [
        full_match,
        full_match,
        full_match,
        [],
        [],
        [(3, "paragraph", "MIT")],
    ]


def test_matches_full_text_of_long_licenses(spark):
    names = [
        "Apache-2.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-2.0",
        "CC0-1.0",
    ]
    names += ["CC-BY-3.0", "CC-BY-4.0", "CC-BY-SA-3.0", "CC-BY-SA-4.0"]
    license_dir = resources.files("skyledger.llm") / "license_texts"
    full_texts = {
        name: (license_dir / f"{name}.txt").read_text("utf-8") for name in names
    }
    apache = full_texts["Apache-2.0"]
    # The copyright holder and the altered terms are fictional.
    variants = [
        *full_texts.items(),
        *(
            (name, textwrap.indent(text.upper(), "# "))
            for name, text in full_texts.items()
        ),
        (
            "Apache-2.0",
            apache.replace("[yyyy] [name of copyright owner]", "2020 Someone"),
        ),
        ("Apache-2.0", apache.partition("APPENDIX")[0]),
        ("GPL-2.0", full_texts["GPL-2.0"].replace("Franklin Street", "Franklin St")),
        ("LGPL-3.0", f"{full_texts['LGPL-3.0']}\n{full_texts['GPL-3.0']}"),
    ]
    altered = [apache.replace("royalty-free", "paid"), full_texts["GPL-3.0"][:20_000]]
    matches = run_license_scan(spark, [text for _, text in variants] + altered)
    assert matches == [[(1, "text", name)] for name, _ in variants] + [[], []]


def test_edge_case_texts(spark):
    notices = "// SPDX-License-Identifier: MPL-2.0\nCopyright 2001 Someone. All rights reserved."
    assert run_license_scan(
        spark, [None, "", "?!\n\n", "Copyright 2001", "a line\n" * 50_000 + notices]
    ) == [
        *[[]] * 4,
        [(50_001, "line", "MPL-2.0"), (50_002, "line", ALL_RIGHTS_RESERVED)],
    ]
    assert run_license_scan(spark, []) == []


def test_custom_licenses_with_ties_and_duplicate_ids(spark):
    entries = [
        ("B", "Do as you like."),
        ("A", "do as you like"),
        ("Empty", "..."),
        ("Null", None),
    ]
    licenses_df = spark.createDataFrame(entries, "license string, text string")
    rows = [(1, "DO AS YOU LIKE"), (1, "DO AS YOU LIKE"), (2, ""), (None, None)]
    result = scan_licenses(
        spark.createDataFrame(rows, "doc_id int, text string"), licenses_df
    )
    assert collect_rows(result.drop("matches").orderBy("doc_id")) == [
        (None, None, []),
        (1, "A", ["A", "B"]),
        (2, None, []),
    ]


def test_accepts_named_copyright_holder_but_rejects_altered_terms(spark):
    bsd_df = known_licenses(spark).where(
        "license = 'BSD-3-Clause' AND length(text) > 1000"
    )
    original = " ".join(bsd_df.first().text.split())
    # The copyright holder is fictional.
    with_holder = re.sub(
        r"(?i)the copyright holders?", "Tern &\nPetrel, Ltd.", original
    )
    altered = with_holder.replace("without specific prior", "with specific prior")
    assert len({original, with_holder, altered}) == 3
    docs = spark.createDataFrame([(1, with_holder), (2, altered)], ["doc_id", "text"])
    result = scan_licenses(docs).select("doc_id", "license").collect()
    assert dict(result) == {1: "BSD-3-Clause", 2: None}


def test_reads_known_licenses_from_directory(spark, tmp_path):
    # The license terms are fictional.
    (tmp_path / "Tern 1.0+.txt").write_text(
        "Use this work freely.\n\nKeep this licence with it.\n"
    )
    (tmp_path / "index.html").write_text("Not a licence")
    licenses_df = read_licenses(spark, str(tmp_path))
    rows = [
        (1, "USE this work freely; keep this license with it"),
        (2, "Not a licence"),
    ]
    result = scan_licenses(spark.createDataFrame(rows, ["doc_id", "text"]), licenses_df)
    assert dict(result.select("doc_id", "license").collect()) == {
        1: "Tern 1.0+",
        2: None,
    }
