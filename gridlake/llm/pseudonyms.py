"""Format-preserving pseudonymization of PII, implemented as Spark expressions.

Each value is matched by regex, validated, and permuted within the valid values of its format. The
pseudonym depends only on the value and the key, so equal values stay linked across documents and
runs, distinct values never collide, and no mapping table needs to be stored or joined.
"""

import calendar
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    conv,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    left,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_to_date,
    when,
    zip_with,
)

from gridlake.llm.arrays import let, find_matches, replace_matches, total
from gridlake.llm.feistel import FeistelCipher
from gridlake.llm.frames import with_fields

# The 73,049 days from 1900 through 2099 are permuted as a two-digit mixed-radix number.
EPOCH_DATE = "1900-01-01"
_DAY_RADICES = [17, 4297]

# Supported date formats. If a date matches two of them, the zero-padded format takes precedence.
_MONTH_PATTERN = f"(?:{'|'.join(month.name.title() for month in calendar.Month)})"
_DATE_FORMAT_PATTERNS = {
    "yyyy-MM-dd": r"\d{4}-\d{2}-\d{2}",
    "yyyy/MM/dd": r"\d{4}/\d{2}/\d{2}",
    "dd.MM.yyyy": r"\d{2}\.\d{2}\.\d{4}",
    "MM/dd/yyyy": r"\d{2}/\d{2}/\d{4}",
    "d.M.yyyy": r"\d{1,2}\.\d{1,2}\.\d{4}",
    "M/d/yyyy": r"\d{1,2}/\d{1,2}/\d{4}",
    "MMMM d, yyyy": rf"{_MONTH_PATTERN} \d{{1,2}}, \d{{4}}",
    "d MMMM yyyy": rf"\d{{1,2}} {_MONTH_PATTERN} \d{{4}}",
}


@dataclass(frozen=True)
class PiiFormat:
    """How to match, validate and permute one PII type. Pseudonyms are valid in the same format.

    A value must have a digit or an ``@`` in its first word, or at the start of its second.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    permute: Callable[[Column, FeistelCipher], Column]


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an email address, preserving the top-level domain."""
    tld = substring_index(value, ".", -1)
    prefix = left(value, F.length(value) - F.length(tld))
    return concat(cipher.permute_characters(prefix), tld)


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a phone number, preserving the country code (its first digit if undelimited)."""
    country_pattern = r"^\+(?:\d{1,3}(?!\d)|\d)"
    national_number = regexp_replace(value, country_pattern, "")
    return concat(
        regexp_extract(value, country_pattern, 0),
        cipher.permute_characters(national_number),
    )


def _luhn_remainder(value: Column) -> Column:
    digits = reverse(find_matches(value, r"\d")).cast("array<int>")
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    return (
        total(transform(digits, lambda d, i: when(i % 2 == 1, doubled[d]).otherwise(d)))
        % 10
    )


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a card number, preserving its Luhn remainder so valid numbers stay valid."""

    def append_check_digit(payload: Column) -> Column:
        remainder_diff = _luhn_remainder(value) - _luhn_remainder(
            concat(payload, lit("0"))
        )
        return concat(payload, pmod(remainder_diff, lit(10)).cast("string"))

    return let(
        cipher.permute_characters(left(value, F.length(value) - 1)), append_check_digit
    )


def _iban_check_digits(country: Column, account: Column) -> Column:
    characters = find_matches(concat(account, country, lit("00")), r"\w")
    digits = find_matches(
        array_join(transform(characters, lambda c: conv(c, 36, 10)), ""), r"\d"
    )
    remainder = aggregate(
        digits, lit(0), lambda acc, d: (acc * 10 + d.cast("int")) % 97
    )
    return lpad((98 - remainder).cast("string"), 2, "0")


def _is_iban(value: Column) -> Column:
    return value.substr(3, 2) == _iban_check_digits(
        value.substr(1, 2), substr(value, lit(5))
    )


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IBAN, preserving the country code and recomputing the check digits."""
    country = value.substr(1, 2)
    account = cipher.permute_characters(substr(value, lit(5)))
    return let(
        account, lambda bban: concat(country, _iban_check_digits(country, bban), bban)
    )


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
    digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return let(cipher.permute(digits, lit([898, 99, 9999])), format_ssn)


def _is_ipv4(value: Column) -> Column:
    return array_max(split(value, r"\.").cast("array<int>")) <= 255


def _pseudonymize_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = split(value, r"\.")
    lower_bounds = transform(
        octets, lambda octet: lit([0, 10, 100])[F.length(octet) - 1]
    )
    radices = transform(octets, lambda octet: lit([10, 90, 156])[F.length(octet) - 1])
    digits = zip_with(octets, lower_bounds, lambda octet, low: octet.cast("int") - low)
    new_octets = zip_with(
        cipher.permute(digits, radices), lower_bounds, lambda digit, low: digit + low
    )
    return array_join(new_octets.cast("array<string>"), ".")


def _convert_by_date_format(value: Column, convert: Callable[[str], Column]) -> Column:
    candidates = (
        when(value.rlike(f"^{p}$"), convert(fmt))
        for fmt, p in _DATE_FORMAT_PATTERNS.items()
    )
    return coalesce(*candidates)


def _days_since_epoch(value: Column) -> Column:
    parsed_date = _convert_by_date_format(value, lambda fmt: try_to_date(value, fmt))
    return datediff(parsed_date, lit(EPOCH_DATE))


def _pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a date, mapping it to the same replacement date regardless of format."""
    low_radix = _DAY_RADICES[1]

    def format_date(permuted: Column) -> Column:
        new_date = date_add(lit(EPOCH_DATE), permuted[0] * low_radix + permuted[1])
        return _convert_by_date_format(value, lambda fmt: date_format(new_date, fmt))

    digits = let(
        _days_since_epoch(value),
        lambda days: array(floor(days / low_radix), days % low_radix),
    )
    return let(cipher.permute(digits, lit(_DAY_RADICES)), format_date)


_LATIN_ALPHANUMERIC = "0-9A-Za-zÀ-ſẞ"
_EMAIL_LOCAL_CHAR = f"[{_LATIN_ALPHANUMERIC}._%+-]"
_OCTET_PATTERN = r"(?:0|[1-9]\d{0,2})"

# Countries whose IBANs end with a full four-character group, keyed by IBAN length (ISO 13616). The
# length is the only way to separate such an IBAN from a trailing currency code or year.
_FULL_GROUP_IBAN_COUNTRIES = {
    16: ("BE",),
    20: ("AT", "BA", "EE", "KZ", "LT", "LU", "MN", "XK"),
    24: ("AD", "CZ", "ES", "MD", "PK", "RO", "SA", "SE", "SK", "TN", "VG"),
    28: ("AL", "AZ", "BY", "CY", "DO", "GT", "HU", "LB", "NI", "PL", "SV"),
    32: ("LC",),
}
_FULL_GROUP_IBAN_PATTERN = "|".join(
    rf"(?:{'|'.join(countries)})\d{{2}}(?: [A-Z\d]{{4}}){{{length // 4 - 1}}}"
    for length, countries in _FULL_GROUP_IBAN_COUNTRIES.items()
)

# A match must not be part of a longer word or number, though an ISO 8601 time may follow it. The
# lookahead for a digit or @ rules out most words before any format is tried.
_START_BOUNDARY = r"(?<![0-9A-Za-z])(?=[^ 0-9@]{0,254}+ ?[0-9@])(?<!\d\.(?=\d))"
_END_BOUNDARY = r"(?!(?!T\d\d:\d\d)[0-9A-Za-z]|(?<=\d)\.\d)"

# Order matters: if a value matches several formats, the first one that validates it is used.
PII_FORMATS = (
    PiiFormat(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++@(?:[{_LATIN_ALPHANUMERIC}-]++\.){{1,16}}[A-Za-z]{{2,24}}",
        lambda value: F.length(value) <= 254,
        _pseudonymize_email,
    ),
    PiiFormat(
        "iban",
        f"{_FULL_GROUP_IBAN_PATTERN}|"
        r"[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)",
        _is_iban,
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        lambda value: _luhn_remainder(value) == 0,
        _pseudonymize_card,
    ),
    # A 16-digit value that fails the Luhn check is an account number or a mistyped card number.
    PiiFormat(
        "account",
        r"\d{16}",
        lambda value: _luhn_remainder(value) != 0,
        _pseudonymize_card,
    ),
    PiiFormat(
        "ssn",
        r"\d{3}-\d{2}-\d{4}",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        _pseudonymize_ssn,
    ),
    PiiFormat(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}"
        r"|\+\d(?:[ -]?\d){7,14}",
        lambda value: size(find_matches(value, r"\d")).between(8, 15),
        _pseudonymize_phone,
    ),
    PiiFormat(
        "ipv4",
        rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}",
        _is_ipv4,
        _pseudonymize_ipv4,
    ),
    PiiFormat(
        "date",
        "|".join(_DATE_FORMAT_PATTERNS.values()),
        lambda value: _days_since_epoch(value).between(0, prod(_DAY_RADICES) - 1),
        _pseudonymize_date,
    ),
)


def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Replace the PII in ``text``, and add ``pseudonyms`` and ``n_pseudonyms``.

    ``pseudonyms`` lists the ``kind`` and new ``value`` of each replacement in text order. Invalid
    values, substrings of longer words or numbers, and texts without PII are left unchanged. A null
    text stays null and has no pseudonyms. No shuffle is required.

    Anyone with access to ``key`` or to the query plan can reverse the replacement.
    """
    return _rewrite(docs, key, formats, inverse=False)


def depseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Reverse ``pseudonymize``. Exact, except that unpadded dates may differ in leading zeros."""
    return _rewrite(docs, key, formats, inverse=True).drop("pseudonyms", "n_pseudonyms")


def _rewrite(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> DataFrame:
    if not key or not formats:
        raise ValueError("pseudonyms need a key and at least one format")
    text = col("text")
    alternation = "|".join(fmt.pattern for fmt in formats)
    pattern = f"{_START_BOUNDARY}(?:{alternation}){_END_BOUNDARY}"

    def build_replacement(value: Column) -> Column:
        def try_format(fmt: PiiFormat) -> Column:
            permuted = fmt.permute(value, FeistelCipher(key, fmt.kind, inverse))
            replacement = struct(lit(fmt.kind).alias("kind"), permuted.alias("value"))
            return when(
                value.rlike(f"^(?:{fmt.pattern})$"),
                when(fmt.is_valid(value), replacement),
            )

        unchanged = struct(lit(None).cast("string").alias("kind"), value.alias("value"))
        return coalesce(*map(try_format, formats), unchanged)

    def build_result(candidates: Column) -> Column:
        valid = F.filter(candidates, lambda candidate: candidate["kind"].isNotNull())
        rewritten = replace_matches(text, pattern, candidates["value"])
        return struct(
            when(size(valid) > 0, rewritten).otherwise(text).alias("text"),
            valid.alias("pseudonyms"),
            size(valid).cast("long").alias("n_pseudonyms"),
        )

    return with_fields(
        docs,
        let(transform(find_matches(text, pattern), build_replacement), build_result),
    )
