"""Tests that pseudonyms are valid, format-preserving and consistent, and only replace PII."""

import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import expr, lit

from skyledger.llm import jobs
from skyledger.llm.pseudonyms import feistel, pseudonymize, restore
from tests.support import final_plan, collect_rows

# The key and all PII values here are synthetic.
KEY = "test key"
VALUES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+49 30 1234567": "phone",
    "192.0.2.44": "ipv4",
    "219-09-9999": "ssn",
    "zoé.doe42@example.org": "email",
    "ZOÉ.DOE42@EXAMPLE.ORG": "email",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "February 29, 1984": "date",
}
NON_PII_TEXT = (
    "4111111111111112 DE88370400440532013000 300.1.1.1 1.2.3.4.5 666-12-3456 1985-02-29 "
    "x4111111111111111 0.4111111111111111 version 2.0, 12345, @home, 50% +3"
)


def run_pseudonymization(spark, texts, key=KEY, operator=pseudonymize):
    docs = spark.createDataFrame(list(enumerate(texts)), "no int, text string")
    result = operator(docs.selectExpr("*", "1 AS pii_kinds", "2 AS value"), key)
    assert result.columns == ["no", "text", "pii_kinds", "value"]
    return [row[1:3] for row in sorted(collect_rows(result))]


def extract_digits(value):
    return re.sub(r"\D", "", value)


def passes_luhn(number):
    terms = (
        int(digit) * (1 + i % 2)
        for i, digit in enumerate(reversed(extract_digits(number)))
    )
    return sum(term // 10 + term % 10 for term in terms) % 10 == 0


@pytest.fixture(scope="module")
def new(spark):
    rows = run_pseudonymization(spark, [f"see ({value}), ok" for value in VALUES])
    assert [kinds for _, kinds in rows] == [[kind] for kind in VALUES.values()]
    return {
        value: re.fullmatch(r"see \((.*)\), ok", row[0])[1]
        for value, row in zip(VALUES, rows)
    }


def test_feistel_network_is_key_dependent_permutation(spark):
    digits = expr("array(id div 35, id div 5 % 7, id % 5)")
    radices = lit([9, 7, 5])
    columns = [digits, feistel(digits, radices, "one"), feistel(digits, radices, "two")]
    plaintext, ciphertext1, ciphertext2 = zip(
        *spark.range(315).select(*columns).collect()
    )
    assert sorted(ciphertext1) == sorted(ciphertext2) == list(plaintext)
    assert (
        sum(a == b or b == c for a, b, c in zip(plaintext, ciphertext1, ciphertext2))
        < 12
    )


def test_pseudonyms_change_values_and_preserve_format(new):
    def get_format(value):
        return [
            (c.isdigit(), c.islower(), c.isupper()) if c.isalnum() else c for c in value
        ]

    assert all(value != pseudonym for value, pseudonym in new.items())
    assert all(
        get_format(value) == get_format(pseudonym)
        for value, pseudonym in new.items()
        if "February" not in value
    )


def test_pseudonyms_are_valid(new):
    assert all(
        passes_luhn(new[value]) for value, kind in VALUES.items() if kind == "card"
    )
    for iban in (
        new[value].replace(" ", "") for value, kind in VALUES.items() if kind == "iban"
    ):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert max(map(int, new["192.0.2.44"].split("."))) <= 255
    assert re.fullmatch(
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", new["219-09-9999"]
    )
    assert new["+49 30 1234567"].startswith("+49 ")


def test_pseudonyms_are_consistent_across_formats(new):
    assert new["4111111111111111"] == extract_digits(new["4111 1111 1111 1111"])
    assert extract_digits(new["+1 (202) 555-0143"]) == "1" + extract_digits(
        new["202-555-0143"]
    )
    assert new["zoé.doe42@example.org"].upper() == new["ZOÉ.DOE42@EXAMPLE.ORG"]
    dates = (new[value] for value, kind in VALUES.items() if kind == "date")
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y"]
    assert len(set(map(datetime.strptime, dates, date_formats))) == 1


def test_day_first_and_month_first_dates_do_not_collide(spark):
    days = [date(1996, 1, 1) + timedelta(offset) for offset in range(3000)]
    texts = [f"{day:%d/%m/%Y}" if day.day > 12 else f"{day:%m/%d/%Y}" for day in days]
    pseudonyms = [text for text, _ in run_pseudonymization(spark, texts)]
    assert len(set(pseudonyms)) == len(days)
    assert [
        text for text, _ in run_pseudonymization(spark, pseudonyms, operator=restore)
    ] == texts


def test_restore_recovers_original_values(spark, new):
    texts = [None, "", NON_PII_TEXT, " ; ".join(new.values())]
    assert run_pseudonymization(spark, texts, operator=restore) == [
        (None, []),
        ("", []),
        (NON_PII_TEXT, []),
        (" ; ".join(VALUES), list(VALUES.values())),
    ]


def test_edge_case_rows(spark, new):
    pii_text = " ; ".join(VALUES)
    padding = "x" * 300_000 + " 7" * 100_000 + " ; "
    expected = " ; ".join(new.values()), list(VALUES.values())
    texts = [None, "", NON_PII_TEXT, pii_text, pii_text, padding + pii_text]
    assert run_pseudonymization(spark, texts) == [
        (None, []),
        ("", []),
        (NON_PII_TEXT, []),
        expected,
        expected,
        (padding + expected[0], expected[1]),
    ]
    assert run_pseudonymization(spark, []) == []
    assert run_pseudonymization(spark, ["192.0.2.44"], "another key") != [
        (new["192.0.2.44"], ["ipv4"])
    ]


def test_replaces_only_pii_in_sample_documents(spark, corpus_dir, documents):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+|\+1 \(\d+\) [\d-]+|\b\d+(?:\.\d+){3}\b|\b\d{16}\b"
    )
    result = jobs.pseudonymized_documents(spark, corpus_dir)
    assert not re.search("Python|Exchange", final_plan(result))
    rows = result.collect()
    assert len(rows) == len(documents) and any(row.n_replaced for row in rows)
    for row in rows:
        original = documents[row.doc_id]["text"]
        values = [
            v
            for v in pii_pattern.findall(original)
            if not v.isdigit() or passes_luhn(v)
        ]
        assert row.n_replaced == len(values) and not any(
            value in row.text for value in values
        )
        assert pii_pattern.sub("", row.text) == pii_pattern.sub("", original)
