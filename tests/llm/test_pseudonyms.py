import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from gridlake.llm import queries
from gridlake.llm.feistel import FeistelCipher
from gridlake.llm.pseudonyms import pseudonymize, depseudonymize
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    generate_prose,
)

# The key and all values are synthetic test data.
KEY = "test key"
PII_VALUES = [
    ("email", "jo.doe42@mail.example.com"),
    ("email", "Éva_straße+x@example.org"),
    ("card", "4111111111111111"),
    ("card", "4111 1111 1111 1111"),
    ("card", "3782-822463-10005"),
    ("account", "4111111111111112"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "DE89370400440532013000"),
    ("ssn", "667-01-0001"),
    ("phone", "+1 (017) 555-0199"),
    ("phone", "017-555-0199"),
    ("phone", "+44 20 7946 0958"),
    ("ipv4", "192.0.2.55"),
    ("date", "1999-12-31"),
    ("date", "1999/12/31"),
    ("date", "31.12.1999"),
    ("date", "12/31/1999"),
    ("date", "December 31, 1999"),
    ("date", "31 December 1999"),
]
NON_PII_LOOKALIKES = [
    "411111111111112",
    "4111 1111 1111 1112",
    "3.1415926535897932",
    "ab4111111111111111cd",
    "GB83WEST12345698765432",
    "666-12-3456",
    "256.1.1.1",
    "1.2.3.4.5",
    "2023-02-30",
    "1066-10-14",
    "13/13/2020",
    "version 3.0 of 2021, at 10:30, for 100 200 3000",
    "name@localhost",
]


@pytest.fixture(scope="module")
def pseudonyms(spark):
    texts = [f"see {value}, or ({value})." for _, value in PII_VALUES]
    rows = (
        pseudonymize(make_documents_df(spark, texts), KEY).orderBy("doc_id").collect()
    )
    for (pii_type, _), row in zip(PII_VALUES, rows, strict=True):
        pseudonym = row.pseudonyms[0].value
        assert row.pseudonyms == [(pii_type, pseudonym)] * 2 and row.n_pseudonyms == 2
        assert row.text == f"see {pseudonym}, or ({pseudonym})."
    return {value: row.pseudonyms[0].value for (_, value), row in zip(PII_VALUES, rows)}


def get_char_classes(value):
    return [
        c if not c.isalnum() else (c.isdigit(), c.isupper(), c.isascii()) for c in value
    ]


def extract_digits(value):
    return re.sub(r"\D", "", value)


def test_replaces_values_and_preserves_format(pseudonyms):
    for original, pseudonym in pseudonyms.items():
        assert pseudonym != original
        assert "December" in original or get_char_classes(
            pseudonym
        ) == get_char_classes(original)


def test_pseudonyms_are_valid_values(pseudonyms):
    for pii_type, value in PII_VALUES:
        pseudonym = pseudonyms[value]
        if pii_type in ("card", "account"):
            luhn_terms = [
                int(d) * (1 + i % 2)
                for i, d in enumerate(reversed(extract_digits(pseudonym)))
            ]
            assert (sum(n // 10 + n % 10 for n in luhn_terms) % 10 == 0) == (
                pii_type == "card"
            )
        elif pii_type == "iban":
            assert (
                int(
                    "".join(
                        str(int(c, 36))
                        for c in pseudonym[4:] + pseudonym[:4]
                        if c != " "
                    )
                )
                % 97
                == 1
            )
        elif pii_type == "ipv4":
            IPv4Address(pseudonym)


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (017) 555-0199"]) == "1" + extract_digits(
        pseudonyms["017-555-0199"]
    )
    date_formats = [
        "%Y-%m-%d",
        "%Y/%m/%d",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%B %d, %Y",
        "%d %B %Y",
    ]
    dates = [pseudonyms[value] for pii_type, value in PII_VALUES if pii_type == "date"]
    assert len(set(map(datetime.strptime, dates, date_formats))) == 1


def test_trailing_text_does_not_prevent_detection(spark):
    # The values are synthetic test data.
    cases = [
        ("BE68 5390 0754 7034", " EUR"),
        ("ES91 2100 0418 4502 0005 1332", " BIC ABCDESMM"),
        ("AT61 1904 3002 3457 3201", " 2024"),
        ("+44 20 7946 0958", " 2024"),
        ("+44 20 7946 0958", " 12345678"),
        ("1999-12-31", "T23:59:00Z"),
    ]
    texts = [value for value, _ in cases] + [value + suffix for value, suffix in cases]
    pseudonymized_df = pseudonymize(make_documents_df(spark, texts), KEY)
    actual = collect_column(pseudonymized_df, "text")
    without_suffix = actual[: len(cases)]
    with_suffix = actual[len(cases) :]
    assert not set(without_suffix) & set(texts)
    assert with_suffix == [
        pseudonym + suffix for pseudonym, (_, suffix) in zip(without_suffix, cases)
    ]
    assert collect_column(depseudonymize(pseudonymized_df, KEY), "text") == texts


def test_feistel_cipher_is_key_dependent_permutation(spark):
    inputs = list(product(range(3), range(10), range(7)))
    df = spark.createDataFrame([(list(n),) for n in inputs], "digits array<int>")
    permuted_columns = (
        FeistelCipher(key, "t").permute(col("digits"), lit([3, 10, 7])) for key in "ab"
    )
    outputs_a, outputs_b = zip(*df.select(*permuted_columns).collect())
    assert sorted(map(tuple, outputs_a)) == sorted(map(tuple, outputs_b)) == inputs
    assert sum(a == b for a, b in zip(outputs_a, outputs_b)) < 8


def test_texts_without_pii_are_unchanged(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *NON_PII_LOOKALIKES,
        generate_prose(1),
        "x" * 200_000 + "@",
        "1" * 100_000,
        "a." * 100_000,
    ]
    rows = (
        pseudonymize(make_documents_df(spark, texts), KEY).orderBy("doc_id").collect()
    )
    assert [(row.text, row.n_pseudonyms) for row in rows] == [
        (text, 0) for text in texts
    ]


def test_depseudonymize_restores_original_texts(spark, sample_texts):
    dates = [date(1900, 1, 1) + timedelta(n) for n in (*range(0, 73049, 997), 73048)]
    texts = [
        *sample_texts,
        *EDGE_CASE_TEXTS,
        generate_prose(2, 30_000)
        + " "
        + " and ".join(value for _, value in PII_VALUES),
        " ".join(map(str, dates)),
        " ".join(f"{area:03}-99-9999" for area in range(1, 900, 2)),
    ]
    assert (
        collect_column(
            depseudonymize(pseudonymize(make_documents_df(spark, texts), KEY), KEY),
            "text",
        )
        == texts
    )


def test_query_replaces_all_pii_in_sample(spark, sample, sample_texts):
    pii_pattern = re.compile(
        r"\S+@[\w.]+\w|\+1 \(\d+\) [\d-]+|\b\d{16}\b|\d+\.\d+\.\d+\.\d+"
    )
    rows = queries.pseudonymized_documents(spark, sample).orderBy("doc_id").collect()
    assert any(row.n_pseudonyms for row in rows)
    for text, row in zip(sample_texts, rows, strict=True):
        values = pii_pattern.findall(text)
        assert row.n_pseudonyms == len(values) and not any(
            v in row.text for v in values
        )
        assert pii_pattern.sub("", row.text) == pii_pattern.sub("", text)
