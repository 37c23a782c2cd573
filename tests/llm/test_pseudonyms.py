"""All numbers, addresses and secrets here are made up for the tests."""

import ipaddress
import random
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from starcast.llm import pseudonyms as pseudonyms_module
from starcast.llm.feistel import FeistelCipher
from starcast.llm.pseudonyms import pseudonymize, pseudonymize_documents, reveal
from starcast.llm.queries import (
    SECRET_CONFIG_KEY,
    get_pseudonym_secret,
    pseudonymized_documents,
    read_table,
)
from starcast.session import default_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    find_python_plan_nodes,
    with_clashing_columns,
)
from tests.llm.plain_pseudonyms import ReferencePseudonymizer
from tests.support import collect_tuples

SECRET = "made-up secret"


def pseudonymize_texts(
    spark, texts, secret: str = SECRET, rewrite=pseudonymize
) -> list[str]:
    result_df = documents(spark, enumerate(texts)).select(
        "doc_id", rewrite("text", secret).alias("text")
    )
    return [text for _, text in sorted(result_df.collect())]


def passes_luhn(text: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall(r"\d", text))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(text: str) -> bool:
    return (
        int(
            "".join(
                str(int(char, 36)) for char in (text[4:] + text[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


VALIDATORS_BY_VALUE = {
    "4111111111111111": passes_luhn,
    "4111-1111-1111-1111": passes_luhn,
    "3782 822463 10005": passes_luhn,
    "DE89 3704 0044 0532 0130 00": passes_mod_97,
    "GB82WEST12345698765432": passes_mod_97,
    "192.0.2.255": ipaddress.IPv4Address,
    "10.99.100.0": ipaddress.IPv4Address,
    "667-01-0001": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch,
    "2024-02-29": date.fromisoformat,
    "31.12.1999": lambda text: datetime.strptime(text, "%d.%m.%Y"),
    "01/02/1900": lambda text: datetime.strptime(text, "%m/%d/%Y"),
    "+1 (202) 555-0143": re.compile(r"\+1 ").match,
    "202-555-0143": bool,
    "+44 20 7946 0958": re.compile(r"\+4").match,
    "Jo.Doé+7@mail.example.com": re.compile(
        r"[A-Z][a-z]\.[A-Z][a-z][ß-ö]\+\d@mail\.example\.com"
    ).fullmatch,
    "Иван@example.com": re.compile(r"[Ѐ-Я][а-џ]{3}@example\.com").fullmatch,
    "王伟@example.com": re.compile(r"[一-龥]{2}@example\.com").fullmatch,
    "SC18 SSCB 1101 0000 0000 0000 1497 USD": passes_mod_97,
    "4222 2222 2222 2": passes_luhn,
    "202-555-0143x12": re.compile(r".*x12").fullmatch,
    "6011 0009 9013 9424 009": passes_luhn,
    "25-12-1999": lambda text: datetime.strptime(text, "%d-%m-%Y"),
}


def test_feistel_cipher_permutes_full_domain_and_is_invertible(spark):
    radices = F.lit([7, 1, 10, 13])
    plaintext_df = spark.range(910).selectExpr(
        "array(id % 7, 0, id DIV 7 % 10, id DIV 70) AS plain"
    )
    encrypted_df = plaintext_df.withColumn(
        "image", FeistelCipher(SECRET).permute(F.col("plain"), radices, "x")
    )
    rows = encrypted_df.withColumn(
        "back",
        FeistelCipher(SECRET, backward=True).permute(F.col("image"), radices, "x"),
    ).collect()
    assert sorted(row.image for row in rows) == sorted(row.plain for row in rows)
    assert all(row.back == row.plain for row in rows)
    assert sum(row.image == row.plain for row in rows) < 10


def test_pseudonyms_are_valid_and_preserve_format(spark):
    pseudonyms = pseudonymize_texts(spark, VALIDATORS_BY_VALUE)
    for (value, is_valid), pseudonym, other_secret_pseudonym in zip(
        VALIDATORS_BY_VALUE.items(),
        pseudonyms,
        pseudonymize_texts(spark, VALIDATORS_BY_VALUE, "x"),
        strict=True,
    ):
        assert len({value, pseudonym, other_secret_pseudonym}) == 3
        assert is_valid(pseudonym)
        assert re.sub(r"\w", "_", pseudonym) == re.sub(r"\w", "_", value)
    assert pseudonymize_texts(spark, pseudonyms, rewrite=reveal) == list(
        VALIDATORS_BY_VALUE
    )


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    filler = generate_prose(1, 100_000)
    pseudonyms = dict(
        zip(
            VALIDATORS_BY_VALUE,
            pseudonymize_texts(spark, VALIDATORS_BY_VALUE),
            strict=True,
        )
    )
    texts = [
        " ".join(VALIDATORS_BY_VALUE),
        f"{filler} ({'), ('.join(VALIDATORS_BY_VALUE)}). {filler}",
        "2024-02-29T08:00, February 29, 2024.",
    ]
    pseudonym_date = date.fromisoformat(pseudonyms["2024-02-29"])
    assert pseudonymize_texts(spark, texts) == [
        " ".join(pseudonyms.values()),
        f"{filler} ({'), ('.join(pseudonyms.values())}). {filler}",
        f"{pseudonym_date}T08:00, {pseudonym_date:%B} {pseudonym_date.day}, {pseudonym_date.year}.",
    ]
    assert (
        pseudonyms["4111-1111-1111-1111"].replace("-", "")
        == pseudonyms["4111111111111111"]
    )
    assert re.sub(r"\D", "", pseudonyms["+1 (202) 555-0143"])[1:] == pseudonyms[
        "202-555-0143"
    ].replace("-", "")


def test_pseudonyms_match_reference_for_all_formats(spark):
    reference = ReferencePseudonymizer(SECRET)
    rng = random.Random(1)
    generators = (
        reference.card,
        reference.iban,
        reference.phone,
        reference.ssn,
        reference.ipv4,
        reference.date,
        reference.email,
    )
    values, expected = zip(
        *[generate(rng) for generate in generators for _ in range(300)], strict=True
    )
    assert pseudonymize_texts(spark, [f"see {value}." for value in values]) == [
        f"see {value}." for value in expected
    ]


def test_card_pseudonym_is_independent_of_trailing_digits(spark):
    card = "4111 1111 1111 1111"
    pseudonym, *suffixed_results = pseudonymize_texts(
        spark, [card, *[f"{card} {number}" for number in range(200)]]
    )
    assert {text[: len(card)] for text in suffixed_results} == {pseudonym}


def test_preserves_unspaced_text_before_email(spark):
    pseudonym, prefixed_result = pseudonymize_texts(
        spark, ["wang@example.com", "请发邮件到" * 20 + "wang@example.com"]
    )
    assert (
        prefixed_result
        == "请发邮件到" * 20 + pseudonym
        != "请发邮件到" * 20 + "wang@example.com"
    )


def test_date_cycle_walking_raises_when_step_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(pseudonyms_module, "_WALK_STEPS", 0)
    with pytest.raises(Exception, match="no pseudonym"):
        pseudonymize_texts(spark, [f"2000-01-{day:02}" for day in range(1, 32)])


def test_date_pseudonyms_permute_full_date_range(spark):
    dates = [str(date(1900, 1, 1) + timedelta(n)) for n in range(73_049)]
    texts = [" ".join(dates[start::16]) for start in range(16)]
    docs_df = documents(spark, enumerate(texts)).repartition(8)
    assert (
        sorted(
            day
            for row in pseudonymize_documents(docs_df, SECRET).collect()
            for day in row.text.split()
        )
        == dates
    )


def test_day_first_and_month_first_dates_do_not_collide(spark):
    dates = [date(1990, 1, 1) + timedelta(n) for n in range(1500)]
    formatted_dates = sorted(
        {f"{day:%d/%m/%Y}" for day in dates} | {f"{day:%m/%d/%Y}" for day in dates}
    )
    pseudonyms = pseudonymize_texts(spark, formatted_dates)
    assert len(set(pseudonyms)) == len(formatted_dates)
    assert pseudonymize_texts(spark, pseudonyms, rewrite=reveal) == formatted_dates


def test_detects_pii_adjacent_to_numbers_and_words(spark):
    card = "4111 1111 1111 1111"
    iban = "BE68 5390 0754 7034"
    phone = "+49 30 123456"
    lines = [
        ("2024", card),
        ("1234 5000", card, "2027"),
        (card, card),
        (card, "2021-03-04"),
        (card, "202-555-0143"),
        (card, "667-01-0001"),
        (card, "10.0.0.1"),
        (iban, "202-555-0143"),
        (iban, "JO@example.com"),
        (iban, "PAID"),
        (iban, "2024 12"),
        (iban, "2021-03-04"),
        (phone, "2021-03-04"),
        (phone, "5 May 1990"),
    ]
    parts = sorted({part for line in lines for part in line})
    pseudonyms = dict(zip(parts, pseudonymize_texts(spark, parts), strict=True))
    assert all(pseudonyms[value] != value for value in (card, iban, phone))
    assert pseudonymize_texts(spark, [" ".join(line) for line in lines]) == [
        " ".join(map(pseudonyms.get, line)) for line in lines
    ]


def test_invalid_values_and_non_pii_text_are_unchanged(spark):
    texts = [
        "4111111111111112 DE88 3704 0044 0532 0130 00, 256.1.1.1 01.2.3.4 1.2.3.4.5 666-12-3456 123-00-4567",
        "2023-02-29 2100-01-01 13/13/2020 Feb 30, 2020; version 4.0. in 1999, ab4111111111111111 me@localhost @a.bc",
        "7" * 100_000,
        *EDGE_CASE_TEXTS,
    ]
    assert pseudonymize_texts(spark, texts) == texts


def test_pseudonymize_documents_preserves_rows_and_schema(spark):
    rows = [(None, "5 May 1990"), (1, None), (2, "5 May 1990"), (2, "5 May 1990")]
    docs_df = with_clashing_columns(documents(spark, rows)).withColumn(
        "n_chars", F.lit(0).cast("bigint")
    )
    result_df = pseudonymize_documents(docs_df.repartition(2), SECRET)
    pseudonym = pseudonymize_texts(spark, ["5 May 1990"])[0]
    assert pseudonym != "5 May 1990"
    assert result_df.dtypes == docs_df.dtypes
    assert not find_python_plan_nodes(result_df)
    assert collect_tuples(result_df.select("doc_id", "text", "n_chars")) == [
        (doc_id, pseudonym, len(pseudonym)) if original_text else (doc_id, None, None)
        for doc_id, original_text in rows
    ]
    assert pseudonymize_documents(docs_df.limit(0), SECRET, ["card"]).count() == 0
    with pytest.raises(ValueError, match="need a secret"):
        pseudonymize("text", "")


def test_corpus_pseudonymization_replaces_all_valid_pii_and_is_reversible(
    spark, data_dir
):
    with pytest.warns(UserWarning, match="no other run"):
        assert len(get_pseudonym_secret(spark)) == 64 and get_pseudonym_secret(
            spark
        ) == get_pseudonym_secret(spark)
    with default_settings(spark, {SECRET_CONFIG_KEY: SECRET}):
        result_df = pseudonymized_documents(spark, data_dir)
    original_rows = collect_tuples(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    pii_pattern = re.compile(
        r"\b\d{16}\b|\b\d+(?:\.\d+){3}|\(\d{3}\) \d{3}-\d{4}|[\w.]+@\w+"
    )
    pii_per_doc = [set(pii_pattern.findall(text)) for _, text in original_rows]
    assert sum(map(len, pii_per_doc)) > 50
    for original_pii, (_, text) in zip(
        pii_per_doc, collect_tuples(result_df), strict=True
    ):
        invalid_cards = {
            value
            for value in original_pii
            if value.isdigit() and not passes_luhn(value)
        }
        assert original_pii & set(pii_pattern.findall(text)) == invalid_cards
    assert (
        sorted(
            map(tuple, result_df.withColumn("text", reveal("text", SECRET)).collect())
        )
        == original_rows
    )
