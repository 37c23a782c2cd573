"""Format-preserving pseudonymization of PII, using only built-in Spark functions.

Each value is matched by regex, validated, and mapped to another valid value of the same format by a secret-keyed
permutation. The mapping is one-to-one and deterministic across documents and runs, and needs no lookup table or
shuffle.

==========  ====================================  ===================================================
Kind        Validation                            Preserved
==========  ====================================  ===================================================
email       followed by a dotted domain           domain, each character's script and category
iban        passes the mod-97 check               country, letters, spacing, checksum validity
date        calendar date from 1900 to 2099       layout, whether the day is after the 12th
ipv4        four octets up to 255                 number of digits in each octet
ssn         area, group and serial are issuable   validity under the same rules
card        13 to 19 digits pass the Luhn check   first digit, spacing, checksum validity
phone       North American, or 8 to 15 after "+"  first digit of the country code, spacing, extension
==========  ====================================  ===================================================
"""

import re
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from unicodedata import ucd_3_2_0

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.expressions import let
from starcast.llm.feistel import FeistelCipher

# Spark datetime patterns. The first one that parses the text as a valid date is used.
DATE_LAYOUTS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "yyyy.MM.dd",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "M/d/yyyy",
    "d/M/yyyy",
    "MM-dd-yyyy",
    "dd-MM-yyyy",
    "M-d-yyyy",
    "d-M-yyyy",
    "dd.MM.yyyy",
    "d.M.yyyy",
    "MMMM d, yyyy",
    "MMM d, yyyy",
    "d MMMM yyyy",
    "d MMM yyyy",
)
_MONTHS = "January February March April May June July August September October November December".split()
_DATE_FIELDS = {
    "yyyy": r"(?:19|20)\d\d",
    "MMMM": f"(?:{'|'.join(_MONTHS)})",
    "MMM": f"(?:{'|'.join(month[:3] for month in _MONTHS)})",
    "MM": r"\d\d",
    "dd": r"\d\d",
    "M": r"\d\d?",
    "d": r"\d\d?",
    ".": r"\.",
}
# The 73,049 days from 1900 to 2099 are encoded as two mixed-radix symbols.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)
# Each cycle-walking step terminates with probability at least 0.39, so fewer than 1 in 10^16 secrets need more steps.
_WALK_STEPS = 100

# Card number patterns, longest first, and the most common card length.
_CARDS = (
    r"\d{4}(?:[ -]\d{4}){3}[ -]\d{1,3}",
    r"\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{13,19}",
    r"\d{4}(?:[ -]\d{4}){2}[ -]\d{1,3}|\d{4}(?:[ -]\d{3}){3}",
)
_USUAL_CARD_DIGITS = 16
# Scripts written without spaces. A switch from these to another script marks the start of an email local part.
_UNSPACED = r"\p{IsHan}\p{InHiragana}\p{InKatakana}\p{IsThai}"


@dataclass(frozen=True)
class PiiFormat:
    """Matching and replacement rules for one kind of PII.

    ``substitute`` returns the pseudonym for text matching the ``shape`` regex, or null if the value is invalid.
    ``before`` and ``after`` are lookarounds that prevent matching part of a longer identifier.
    When the regex cannot separate a value from adjacent text, ``readings`` lists candidate substrings to try in order.
    """

    shape: str
    substitute: Callable[[Column, FeistelCipher], Column]
    before: str = r"(?<!\d\.)"
    after: str = r"(?![A-Za-z0-9]|\.\d)"
    readings: Callable[[Column], Column] = F.array

    def rewrite(self, match: Column, cipher: FeistelCipher) -> Column:
        """Replace the first valid candidate in ``match``. Return null if none is valid or ``shape`` does not match."""

        def try_candidate(acc: Column, value: Column) -> Column:
            return F.coalesce(
                acc, F.replace(match, value, self.substitute(value, cipher))
            )

        rewritten = F.aggregate(
            self.readings(match), F.lit(None).cast("string"), try_candidate
        )
        return F.when(match.rlike(f"^(?:{self.shape})$"), rewritten)


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<int>")


def _interleave(separators: Column, values: Column) -> Column:
    return F.array_join(
        F.zip_with(separators, values, lambda sep, value: F.concat_ws("", sep, value)),
        "",
    )


def _replace_digits(value: Column, new_digits: Column) -> Column:
    return _interleave(F.split(value, r"\d"), new_digits)


def _permute_digits(digits: Column, cipher: FeistelCipher, domain: str) -> Column:
    return cipher.permute(digits, F.array_repeat(F.lit(10), F.size(digits)), domain)


def _luhn_check_digit(payload: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.reverse(payload),
        lambda digit, i: F.when(i % 2 == 0, doubled[digit]).otherwise(digit),
    )
    return F.pmod(F.aggregate(terms, F.lit(0), lambda acc, term: acc - term), F.lit(10))


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a card number, permuting the first 16 digits independently and preserving their Luhn remainder.

    This keeps the pseudonym stable when trailing digits, such as an expiry month, happen to form a longer valid number.
    """

    def get_payload(digits: Column) -> Column:
        return F.slice(digits, 1, F.size(digits) - 1)

    def luhn_remainder(digits: Column) -> Column:
        return F.element_at(digits, -1) - _luhn_check_digit(get_payload(digits))

    def permute_suffix(digits: Column, prefix: Column) -> Column:
        suffix = F.slice(get_payload(digits), F.size(prefix) + 1, F.size(digits))
        payload = F.concat(prefix, _permute_digits(suffix, cipher, "card"))
        return let(
            payload,
            lambda x: F.array_append(
                x, F.pmod(_luhn_check_digit(x) + luhn_remainder(digits), 10)
            ),
        )

    def build_pseudonym(digits: Column) -> Column:
        head = permute_suffix(
            F.slice(digits, 1, _USUAL_CARD_DIGITS), F.slice(digits, 1, 1)
        )
        new_digits = let(
            head,
            lambda x: F.when(F.size(x) == F.size(digits), x).otherwise(
                permute_suffix(digits, x)
            ),
        )
        return F.when(luhn_remainder(digits) == 0, _replace_digits(value, new_digits))

    return let(_extract_digits(value), build_pseudonym)


def _find_card_candidates(match: Column) -> Column:
    """Return all candidate card numbers, longest first, since a match may include an adjacent year or amount."""
    return F.concat(
        *[
            F.regexp_extract_all(match, F.lit(rf"(?<!\d)(?=({pattern})(?!\d))"), 1)
            for pattern in _CARDS
        ]
    )


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    digits = _extract_digits(value)
    prefix_length = (value.startswith("+") | (F.size(digits) > 10)).cast("int")
    suffix = _permute_digits(
        F.slice(digits, prefix_length + 1, F.size(digits)), cipher, "phone"
    )
    return _replace_digits(value, F.concat(F.slice(digits, 1, prefix_length), suffix))


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    # Valid area numbers are 1 to 899, excluding 666.
    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    symbols = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(ssn: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            ssn[0] + 1 + (ssn[0] >= 665).cast("int"),
            ssn[1] + 1,
            ssn[2] + 1,
        )

    return F.when(
        is_valid,
        let(cipher.permute(symbols, F.lit([898, 99, 9999]), "ssn"), format_ssn),
    )


def _pseudonymize_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    parts = F.split(value, r"\.")

    def pick_by_length(*choices: int) -> Column:
        return F.transform(
            parts, lambda part: F.element_at(F.lit(list(choices)), F.length(part))
        )

    octets = parts.cast("array<int>")
    minimums = pick_by_length(0, 10, 100)
    radices = pick_by_length(10, 90, 156)
    symbols = F.zip_with(octets, minimums, lambda octet, low: octet - low)
    is_valid = (F.array_min(symbols) >= 0) & (F.array_max(octets) <= 255)
    new_octets = F.zip_with(
        cipher.permute(symbols, radices, "ipv4"),
        minimums,
        lambda symbol, low: symbol + low,
    )
    return F.when(is_valid, F.array_join(new_octets.cast("array<string>"), "."))


def _build_date_pattern(layout: str) -> str:
    return re.sub(r"y+|M+|d+|\.", lambda field: _DATE_FIELDS[field[0]], layout)


def _permute_day(date: Column, cipher: FeistelCipher) -> Column:
    """Permute a date, using cycle walking to preserve whether its day of month is greater than 12.

    This prevents an unambiguous day-first date such as 25/12/1999 from mapping to one that parses as month-first.
    """
    epoch = F.lit(_FIRST_DAY).cast("date")
    radix = _DAY_RADICES[1]

    def is_in_domain(candidate: Column) -> Column:
        return (F.day(candidate) > 12) == (F.day(date) > 12)

    def cycle_walk(candidate: Column, step: Column) -> Column:
        offset = F.datediff(candidate, epoch)
        symbols = cipher.permute(
            F.array(F.floor(offset / radix), offset % radix),
            F.lit(list(_DAY_RADICES)),
            "date",
        )
        next_candidate = F.date_add(epoch, let(symbols, lambda x: x[0] * radix + x[1]))
        return F.when((step > 0) & is_in_domain(candidate), candidate).otherwise(
            next_candidate
        )

    def validate_result(acc: Column) -> Column:
        return F.when(is_in_domain(acc), acc).otherwise(
            F.raise_error("A date has no pseudonym under this secret.")
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(_WALK_STEPS)), date, cycle_walk, validate_result
    )


def _pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
    def matches_layout(layout: str) -> Column:
        return (
            value.rlike(f"^{_build_date_pattern(layout)}$")
            & F.try_to_date(value, layout).isNotNull()
        )

    def build_pseudonym(layout: Column) -> Column:
        new_date = let(
            F.call_function("to_date", value, layout),
            lambda date: _permute_day(date, cipher),
        )
        return F.when(
            layout.isNotNull(), F.call_function("date_format", new_date, layout)
        )

    return let(
        F.coalesce(
            *[F.when(matches_layout(layout), layout) for layout in DATE_LAYOUTS]
        ),
        build_pseudonym,
    )


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    country = F.substring(value, 1, 2)
    account = F.substr(value, F.lit(5))

    def build_iban(bban: Column) -> Column:
        chars = F.regexp_extract_all(
            F.concat(bban, country, F.lit("00")), F.lit(r"\w"), 0
        )
        numbers = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
        remainder = F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return F.format_string("%s%02d%s", country, 98 - remainder, bban)

    new_account = _replace_digits(
        account, _permute_digits(_extract_digits(account), cipher, "iban")
    )
    return F.when(build_iban(account) == value, let(new_account, build_iban))


def _find_iban_candidates(match: Column) -> Column:
    """Return prefixes of nine down to four groups, since a match may include a trailing uppercase word or number."""
    return F.array_distinct(
        F.array(
            *[
                F.substring_index(match, " ", num_groups)
                for num_groups in range(9, 3, -1)
            ]
        )
    )


@cache
def alphabets() -> list[range]:
    """Return code point ranges for the digits and each contiguous run of upper, lower, uncased or mixed-case letters.

    Uses the frozen Unicode 3.2 tables so pseudonyms are stable across upgrades. Letters added later are not replaced.
    """
    runs = [
        (category, list(cps))
        for category, cps in groupby(
            range(0x30000), lambda cp: ucd_3_2_0.category(chr(cp))
        )
    ]
    ranges = [range(ord("0"), ord("9") + 1)]
    for category, group in groupby(
        runs, lambda run: run[0] if len(run[1]) > 3 else run[0][0]
    ):
        if category.startswith("L"):
            parts = [cps for _, cps in group]
            ranges.append(range(parts[0][0], parts[-1][-1] + 1))
    return ranges


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    ranges = F.from_json(
        F.lit(str([[alphabet.start, len(alphabet)] for alphabet in alphabets()])),
        "array<array<int>>",
    )

    def lookup_alphabet(char: Column) -> Column:
        code_point = F.ascii(char)
        candidates = F.when(code_point < 128, F.slice(ranges, 1, 3)).otherwise(ranges)
        matching = F.filter(
            candidates,
            lambda alphabet: (code_point - alphabet[0]).between(0, alphabet[1] - 1),
        )
        return F.concat(
            F.coalesce(F.get(matching, 0), F.array(code_point, F.lit(1))),
            F.array(code_point),
        )

    def decode_symbol(char: Column, symbol: Column) -> Column:
        return F.decode(F.unhex(F.lpad(F.hex(char[0] + symbol), 8, "0")), "UTF-32")

    def build_pseudonym(chars: Column) -> Column:
        symbols = F.transform(chars, lambda char: char[2] - char[0])
        radices = F.transform(chars, lambda char: char[1])
        return F.array_join(
            F.zip_with(chars, cipher.permute(symbols, radices, "email"), decode_symbol),
            "",
        )

    return let(
        F.transform(F.regexp_extract_all(value, F.lit("."), 0), lookup_alphabet),
        build_pseudonym,
    )


def _build_local_part_pattern(letters: str, extra_chars: str) -> str:
    return rf"(?<![{letters}{extra_chars}])[{letters}{extra_chars}\d][{letters}\d._%+-]{{0,63}}+@"


_DATE = "|".join(map(_build_date_pattern, DATE_LAYOUTS))
_IPV4 = r"\d{1,3}(?:\.\d{1,3}){3}"
_SSN = r"\d{3}-\d\d-\d{4}"
# Negative lookahead that stops a variable-length number from consuming the next value.
_NO_VALUE = rf"(?! (?:{_DATE}|{_IPV4}|{_SSN}|(?:1[.-])?\d{{3}}[ .-]\d{{3}}[ .-]\d{{4}}|[\w.%+-]{{1,64}}+@))"
_GROUP = rf"(?:{_NO_VALUE}[ -]\d{{4}})"
_SHORT_GROUP = rf"(?:{_NO_VALUE}[ -]\d{{1,3}})"

# Earlier formats take precedence when patterns overlap.
FORMATS = {
    "email": PiiFormat(
        "|".join(
            [
                _build_local_part_pattern(rf"[\p{{L}}\p{{M}}&&[^{_UNSPACED}]]", "_%+"),
                r"(?!\d)" + _build_local_part_pattern(_UNSPACED, ""),
            ]
        ),
        _pseudonymize_email,
        before=r"(?=[^\s@]{1,64}+@)",
        after=r"(?=(?:[\p{L}\p{M}\d-]{1,63}+\.){1,8}\p{L}[\p{L}\p{M}])",
    ),
    "iban": PiiFormat(
        rf"[A-Z]{{2}}\d\d(?:[A-Z\d]{{11,30}}|(?:{_NO_VALUE} [A-Z\d]{{4}}){{2,7}}(?:{_NO_VALUE} [A-Z\d]{{1,3}})?)",
        _pseudonymize_iban,
        readings=_find_iban_candidates,
    ),
    "date": PiiFormat(_DATE, _pseudonymize_date, after=r"(?![A-SU-Za-z0-9]|\.\d)"),
    "ipv4": PiiFormat(_IPV4, _pseudonymize_ipv4),
    "ssn": PiiFormat(_SSN, _pseudonymize_ssn),
    "card": PiiFormat(
        rf"\d{{4}}(?:{_GROUP}{{4,6}}(?![ -]\d{{4}})|{_GROUP}{{3}}){_SHORT_GROUP}?"
        rf"|\d{{4}}(?:{_GROUP}{{2}}{_SHORT_GROUP}|(?:[ -]\d{{3}}){{3}})|{_CARDS[1]}",
        _pseudonymize_card,
        readings=_find_card_candidates,
    ),
    "phone": PiiFormat(
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        rf"|\+[1-9](?:[ ()-]{{0,2}}\d){{7}}(?:{_NO_VALUE}[ ()-]{{0,2}}\d){{0,7}}",
        _pseudonymize_phone,
        after=r"(?:(?![A-Za-z0-9]|\.\d)|(?=(?i:x|ext\.?) ?\d))",
    ),
}


def pseudonymize(
    text: Column | str, secret: str, kinds: Collection[str] = tuple(FORMATS)
) -> Column:
    """Replace every valid PII value of the given kinds with its pseudonym. Other text and nulls are unchanged.

    Keys derived from the secret appear as literals in the query plan, so protect event logs like the secret itself.
    """
    return _pseudonymize_text(text, FeistelCipher(secret), kinds)


def reveal(
    text: Column | str, secret: str, kinds: Collection[str] = tuple(FORMATS)
) -> Column:
    """Reverse ``pseudonymize``.

    Dates are always recovered, but use an earlier entry of ``DATE_LAYOUTS`` if the pseudonym also matches it. An IBAN
    or card number is not recovered if its pseudonym happens to form a valid number with adjacent digit groups.
    """
    return _pseudonymize_text(text, FeistelCipher(secret, backward=True), kinds)


def pseudonymize_documents(
    docs: DataFrame, secret: str, kinds: Collection[str] = tuple(FORMATS)
) -> DataFrame:
    """Pseudonymize the ``text`` column, preserving all columns and rows, including duplicates.

    Texts may have any length. Null and empty texts are unchanged, and empty input returns an empty result. A date's
    length can change, so ``n_chars`` is recomputed if present (null for null text).
    """
    pseudonymized = docs.withColumn("text", pseudonymize("text", secret, kinds))
    if "n_chars" not in docs.columns:
        return pseudonymized
    return pseudonymized.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def _pseudonymize_text(
    text: Column | str, cipher: FeistelCipher, kinds: Collection[str]
) -> Column:
    if not cipher.secret or not kinds or not set(kinds) <= FORMATS.keys():
        raise ValueError(
            f"Pseudonyms need a secret and one or more of these kinds: {', '.join(FORMATS)}."
        )
    text = F.col(text) if isinstance(text, str) else text
    formats = [fmt for kind, fmt in FORMATS.items() if kind in kinds]
    alternatives = "|".join(
        f"{fmt.before}(?:{fmt.shape}){fmt.after}" for fmt in formats
    )
    pattern = f"(?<![A-Za-z0-9])(?:{alternatives})"

    def pseudonymize_match(match: Column) -> Column:
        return F.coalesce(*[fmt.rewrite(match, cipher) for fmt in formats], match)

    def replace_all(values: Column) -> Column:
        replaced = _interleave(
            F.split(text, pattern), F.transform(values, pseudonymize_match)
        )
        return F.when(F.size(values) > 0, replaced).otherwise(text)

    return F.when(
        text.rlike("[0-9@]"),
        let(F.regexp_extract_all(text, F.lit(pattern), 0), replace_all),
    ).otherwise(text)
