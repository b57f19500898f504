"""All PII and keys in this module are synthetic test data."""

import random
import re
import unicodedata
from datetime import date, datetime, timedelta
from hashlib import sha256
from ipaddress import ip_address

import pytest
from pyspark.sql.functions import array, col, lit

from slotmetrics.llm.feistel import permute, mixed_radix_digit
from slotmetrics.llm.pseudonyms import pseudonymise, depseudonymise
from slotmetrics.llm.queries import pseudonymised_documents
from slotmetrics.sources.storage import materialize
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

KEY = "key for tests"
PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "FR14 2004 1010 0505 0001 3M02 606": "iban",
    "BE68 5390 0754 7034": "iban",
    "+1 (212) 555-0142": "phone",
    "212.555.0142": "phone",
    "+1 (012) 555-0142": "phone",
    "+44 20 7946 0958": "phone",
    "078-05-1120": "ssn",
    "2024-02-29": "date",
    "02/29/2024": "date",
    "29.02.2024": "date",
    "2024/02/29": "date",
    "29-02-2024": "date",
    "29-Feb-2024": "date",
    "192.0.2.44": "ipv4",
    "2001:db8::8a2e:370:7334": "ipv6",
    "2001:0DB8:0000:0000:0000:8A2E:0370:7334": "ipv6",
    "415 555 2671": "phone",
    "2223 0031 2200 3222": "card",
    "Zoë.Roe+7@mail.example.org": "email",
    "zoë.roe+7@mail.example.org": "email",
}


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(number)[::-1])
        )
        % 10
        == 0
    )


def passes_mod_97(iban):
    return (
        int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4] if char != " "))
        % 97
        == 1
    )


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-zà-ÿ]", "a", re.sub(r"\d", "9", text)))


def script_and_case(symbol):
    return unicodedata.name(symbol).split()[0], symbol.isupper()


def reference_permutation(digits, tweak):
    """Apply a reference Feistel network to mixed-radix digits given as (value, minimum, radix) tuples."""

    def digest(*parts):
        return sha256(",".join(map(str, parts)).encode()).hexdigest()

    values = [value for value, _, _ in digits]
    for round_idx in range(10):
        seed = digest(
            digest(KEY), tweak, round_idx, len(values), *values[1 - round_idx % 2 :: 2]
        )
        for i in range(round_idx % 2, len(values), 2):
            _, low, radix = digits[i]
            values[i] = low + (values[i] - low + int(digest(seed, i)[:15], 16)) % radix
    return values


def plain_pseudonym(match):
    value, kind = match[0], match.lastgroup
    if kind == "email":
        prefix, _, tld = value.rpartition(".")
        digits = [
            (ord(char), *((48, 10) if char.isdigit() else (97, 26)))
            for char in prefix
            if char.isalnum()
        ]
        permuted = iter(reference_permutation(digits, kind))
        return f"{re.sub('[a-z0-9]', lambda _: chr(next(permuted)), prefix)}.{tld}"
    if kind == "ipv4":
        digits = [
            (int(octet), *[(0, 10), (10, 90), (100, 156)][len(octet) - 1])
            for octet in value.split(".")
        ]
        return (
            ".".join(map(str, reference_permutation(digits, kind)))
            if max(digits)[0] < 256
            else value
        )
    if kind == "phone":
        digits = [(int(digit), 0, 10) for digit in extract_digits(value)[1:]]
        for i in (0, 3):
            digits[i] = digits[i][0], *((0, 2) if digits[i][0] < 2 else (2, 8))
        return "+1 ({}{}{}) {}{}{}-{}{}{}{}".format(
            *reference_permutation(digits, kind)
        )
    if kind == "date":
        high_digit, low_digit = divmod(
            (date.fromisoformat(value) - date(1900, 1, 1)).days, 17
        )
        low_digit, high_digit = reference_permutation(
            [(low_digit, 0, 17), (high_digit, 0, 4297)], kind
        )
        return str(date(1900, 1, 1) + timedelta(low_digit + 17 * high_digit))
    digits = [(int(digit), 0, 10) for digit in value[1:-1]]
    if value[0] == "2":
        digits[0] = digits[0][0], *(
            (0, 2) if value[1] < "2" else (2, 6) if value[1] < "8" else (8, 2)
        )
    payload = value[0] + "".join(map(str, reference_permutation(digits, kind)))
    return (
        next(
            filter(
                passes_luhn, (f"{payload}{check_digit}" for check_digit in range(10))
            )
        )
        if passes_luhn(value)
        else value
    )


def reference_pseudonymise(text):
    patterns = {
        "email": r"[a-z0-9._]+@[a-z0-9.]+[a-z]",
        "ipv4": r"\d+\.\d+\.\d+\.\d+",
        "phone": r"\+1 \(\d{3}\) \d{3}-\d{4}",
        "date": r"\d{4}-\d\d-\d\d",
        "card": r"\b\d{16}\b",
    }
    return re.sub(
        "|".join(f"(?P<{kind}>{pattern})" for kind, pattern in patterns.items()),
        plain_pseudonym,
        text,
    )


def replace(spark, texts, key=KEY):
    return (
        pseudonymise(make_documents_df(spark, texts), key).orderBy("doc_id").collect()
    )


def test_feistel_network_is_invertible_permutation(spark):
    def make_digits(first, second, third):
        return array(
            mixed_radix_digit(first, 0, 7),
            mixed_radix_digit(second, 10, 5),
            mixed_radix_digit(third, 2, 8),
        )

    digits = make_digits(col("id") % 7, col("id") % 5 + 10, col("id") % 8 + 2)
    permuted_df = spark.range(280).select(
        digits["value"].alias("old"), permute(digits, KEY, lit("t")).alias("new")
    )
    restored_col = permute(
        make_digits(*(col("new")[i] for i in range(3))), KEY, lit("t"), inverse=True
    )
    original, permuted, restored = zip(
        *permuted_df.select("old", "new", restored_col).collect()
    )
    assert sorted(permuted) == sorted(original) and restored == original
    assert sum(before == after for before, after in zip(original, permuted)) < 6


def test_pseudonyms_preserve_format_validity_and_referential_integrity(spark):
    rows = replace(spark, [f"😀 {value}, ok" for value in PII_SAMPLES])
    assert [row.pii for row in rows] == [
        [(kind, 2, 2 + len(value))] for value, kind in PII_SAMPLES.items()
    ]
    pseudonyms = {value: row.text[2:-4] for value, row in zip(PII_SAMPLES, rows)}
    assert all(
        pseudonym != value and shape(pseudonym) == shape(value)
        for value, pseudonym in pseudonyms.items()
    )
    assert all(
        passes_luhn(pseudonyms[value])
        for value, kind in PII_SAMPLES.items()
        if kind == "card"
    )
    assert pseudonyms["4111111111111111"] == extract_digits(
        pseudonyms["4111 1111 1111 1111"]
    )
    assert all(
        passes_mod_97(pseudonyms[value])
        for value, kind in PII_SAMPLES.items()
        if kind == "iban"
    )
    assert pseudonyms["DE89370400440532013000"] == pseudonyms[
        "DE89 3704 0044 0532 0130 00"
    ].replace(" ", "")
    assert extract_digits(pseudonyms["+1 (212) 555-0142"]) == "1" + extract_digits(
        pseudonyms["212.555.0142"]
    )
    assert (
        f"{date.fromisoformat(pseudonyms['2024-02-29']):%m/%d/%Y %d.%m.%Y}"
        == f"{pseudonyms['02/29/2024']} {pseudonyms['29.02.2024']}"
    )
    assert (
        pseudonyms["Zoë.Roe+7@mail.example.org"].lower()
        == pseudonyms["zoë.roe+7@mail.example.org"]
    )
    assert (
        len(
            {
                ip_address(pseudonyms[value])
                for value, kind in PII_SAMPLES.items()
                if kind == "ipv6"
            }
        )
        == 1
    )


def test_email_pseudonyms_preserve_unicode_script_and_round_trip(spark):
    names = [
        "иван.петров",
        "Иван.Петров",
        "张伟",
        "Σοφίας",
        "Łukasz.Żółć",
        "김민준",
        "さくら",
        "محمد",
        "राजेश",
        "Müller",
    ]
    texts = [f"{name}@почта.рф" for name in names] + [
        "请联系john@example.com",
        "Straße.İı.ǅK@example.org",
    ]
    pseudonymised_df = materialize(pseudonymise(make_documents_df(spark, texts), KEY))
    text_by_id = collect_by_id(pseudonymised_df, "text")
    for doc_id, name in enumerate(names):
        pseudonym, domain = text_by_id[doc_id].split("@")
        assert (
            sum(
                old_char != new_char
                for old_char, new_char in zip(name, pseudonym, strict=True)
            )
            > len(name) / 2
        )
        assert list(map(script_and_case, pseudonym)) == list(map(script_and_case, name))
        assert domain.endswith(".рф") and "почта" not in domain
    assert text_by_id[0] == text_by_id[1].lower()
    assert re.fullmatch(r"请联系(?!john)[a-z]{4}@[a-z]{7}\.com", text_by_id[len(names)])
    assert collect_by_id(depseudonymise(pseudonymised_df, KEY), "text") == dict(
        enumerate(texts)
    )


def test_adjacent_numbers_do_not_change_pseudonyms(spark):
    templates = [
        "ref 2024 {0}",
        "5024 {0} 1999",
        "{0} {1}",
        "1111 2222 {1} 0001 {0} {2}",
        "{2}-{3}",
    ]
    templates.append("1998 1999 2000 2001 2002")
    values = ["4111 1111 1111 1111", "2223 0031 2200 3222", "2020-01-01", "2020-12-31"]
    texts = values + [template.format(*values) for template in templates]
    pseudonymised_df = materialize(pseudonymise(make_documents_df(spark, texts), KEY))
    actual = [row.text for row in pseudonymised_df.orderBy("doc_id").collect()]
    assert actual[len(values) :] == [template.format(*actual) for template in templates]
    assert collect_by_id(depseudonymise(pseudonymised_df, KEY), "text") == dict(
        enumerate(texts)
    )


def test_date_pseudonym_is_consistent_across_formats(spark):
    def format_variants(day):
        with_month_name = (
            f"{day.day} {day:%B %Y}",
            f"{day.day} {day:%b %Y}",
            f"{day:%B} {day.day}, {day.year}",
        )
        unpadded = (
            f"{day.month}/{day.day}/{day.year}",
            f"{day.day}.{day.month}.{day.year}",
        )
        return [
            day.isoformat(),
            *with_month_name,
            f"{day:%b} {day.day}, {day.year}",
            *unpadded,
            f"{day:%d-%b-%Y}",
        ]

    days = [
        date(1901 + 3 * i, (1, 2, 3, 4, 6, 7, 8, 9)[i % 8], 1 + i % 28)
        for i in range(60)
    ]
    for day, row in zip(
        days,
        replace(spark, [" é 2023-02-29; ".join(format_variants(day)) for day in days]),
    ):
        values = [row.text[span.start : span.end] for span in row.pii]
        assert (
            values
            == format_variants(date.fromisoformat(values[0]))
            != format_variants(day)
        )
        assert row.text == " é 2023-02-29; ".join(values)


def test_dates_with_month_names_round_trip_next_to_other_numbers(spark):
    days = (date(1900, 1, 1) + timedelta(offset) for offset in range(0, 73049, 301))
    texts = [
        f"+44 20 7946 0958 {day.day} {day:%B %Y} {day:%B} {day.day}, {day.year} 192.0.2.44"
        for day in days
    ]
    pseudonymised_df = materialize(pseudonymise(make_documents_df(spark, texts), KEY))
    assert all(
        [span.kind for span in row.pii] == ["phone", "date", "date", "ipv4"]
        for row in pseudonymised_df.collect()
    )
    assert collect_by_id(depseudonymise(pseudonymised_df, KEY), "text") == dict(
        enumerate(texts)
    )


def test_supports_day_first_dates(spark):
    pseudonymised_df = pseudonymise(
        make_documents_df(spark, ["25/12/1985 1985-12-25"]), KEY, day_first=True
    )
    day_first_date, iso_date = pseudonymised_df.first().text.split()
    assert (
        datetime.strptime(day_first_date, "%d/%m/%Y")
        == datetime.fromisoformat(iso_date)
        != datetime(1985, 12, 25)
    )


def test_different_keys_produce_different_pseudonyms(spark):
    assert all(
        left.text != right.text
        for left, right in zip(
            replace(spark, PII_SAMPLES), replace(spark, PII_SAMPLES, "other")
        )
    )


def test_invalid_values_are_unchanged(spark):
    texts = """4111111111111112 2023-02-29 1899-12-31 13/13/2020 256.1.1.1 1.2.3.4.5 666-12-3456 123-00-4567 a@b
    0.4111111111111111 ab4111111111111111 +12 100-2000 DE88370400440532013000 DE8937040044053201300""".split()
    texts += [
        "30 February 2020",
        "Marsh 3, 2020",
        "in May 2020",
        None,
        "",
        generate_text(1),
    ]
    assert [(row.text, row.pii) for row in replace(spark, texts)] == [
        (text, []) for text in texts
    ]


@pytest.mark.parametrize("separators", [[" and ", ",\n", "é "], [" "]])
def test_depseudonymise_restores_original_texts(spark, separators):
    rng = random.Random(11)
    values = [
        *(
            str(date(1900, 1, 1) + timedelta(offset))
            for offset in [0, 73048, *rng.sample(range(73049), 300)]
        ),
        *(
            f"{rng.randint(1, 899):03}-{rng.randint(1, 99):02}-{rng.randint(1, 9999):04}"
            for _ in range(300)
        ),
        *(".".join(str(rng.randrange(256)) for _ in range(4)) for _ in range(300)),
        *(f"{rng.randrange(10**16):016}" for _ in range(300)),
        *(
            f"({rng.randrange(1000):03}) {rng.randrange(1000):03}-0100"
            for _ in range(100)
        ),
        *PII_SAMPLES,
    ]
    texts = [
        "".join(rng.choice(values) + rng.choice(separators) for _ in range(size))
        for size in [5] * 100 + [3000]
    ]
    pseudonymised_df = materialize(pseudonymise(make_documents_df(spark, texts), KEY))
    assert not set(collect_by_id(pseudonymised_df, "text").values()) & set(texts)
    assert collect_by_id(depseudonymise(pseudonymised_df, KEY), "text") == dict(
        enumerate(texts)
    )


def test_preserves_duplicate_rows_and_other_columns(spark):
    pseudonymised_df = pseudonymise(
        with_conflicting_columns(make_documents_df(spark, [(None, "192.0.2.44")] * 2)),
        KEY,
    )
    assert preserves_conflicting_columns(pseudonymised_df)
    assert (pseudonymised_df.count(), pseudonymised_df.distinct().count()) == (2, 1)


def test_job_replaces_all_pii_in_sample_documents(spark, medium_data, sample):
    text_by_id = collect_by_id(pseudonymised_documents(spark, medium_data), "text")
    pii_pattern = r"[\w.]+@[\w.]+\w|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+"
    for row in sample("documents"):
        pii_values = re.findall(pii_pattern, row["text"]) + list(
            filter(passes_luhn, re.findall(r"\b\d{16}\b", row["text"]))
        )
        assert not any(value in text_by_id[row["doc_id"]] for value in pii_values)
        assert pii_values or text_by_id[row["doc_id"]] == row["text"]


def test_job_matches_reference_implementation(spark, sample, tmp_path):
    rng = random.Random(3)
    texts = [row["text"] for row in sample("documents") if row["text"].isascii()]
    days = (date(1900, 1, 1) + timedelta(rng.randrange(73049)) for _ in range(500))
    texts += [f"On {day}: {rng.randrange(10**16):016}" for day in days]
    text_by_id = collect_by_id(
        pseudonymised_documents(
            spark, write_corpus(tmp_path, documents=enumerate(texts))
        ),
        "text",
    )
    assert [
        text
        for doc_id, text in enumerate(texts)
        if text_by_id[doc_id] != reference_pseudonymise(text)
    ] == []
