"""JSON canonicalization using only built-in functions: sorted keys, no extra whitespace and normalized numbers.

Spark's parser rejects duplicate keys, strings over 20 million characters, numbers over 1,000 characters and
nesting beyond 1,000 levels. Such inputs are treated as malformed JSON.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.llm.expressions import let

STRING = r'"(?:[^"\\]++|\\.)*+"'
# Numbers that need more padding zeros than this are written in scientific notation.
_MAX_ZEROS = 20
# A variant stores and serializes numbers in canonical form unless they match this pattern.
_INEXACT_NUMBER = r"[\d.](?:[eE]|[\d.]{18})"
_TOKEN = rf'{STRING}|[-\d][-+.\deE]*+|[^-"\d]++'
_NUMBER = r"^(-?)(\d+)\.?(\d*)[eE]?([-+]?\d*)$"


def canonicalize_json(text: Column) -> Column:
    """Return canonical JSON with no loss of numeric precision, or null if the text is not exactly one JSON value."""

    def serialize_losslessly(marker: Column) -> Column:
        def quote_number(token: Column) -> Column:
            return F.when(
                token.rlike(r"^[-\d]"),
                F.format_string('"%s%s"', marker, _number(token)),
            ).otherwise(token)

        quoted_json = F.array_join(
            F.transform(F.regexp_extract_all(text, F.lit(_TOKEN), 0), quote_number), ""
        )
        return F.regexp_replace(
            F.to_json(F.try_parse_json(quoted_json)),
            F.format_string('"%s([^"]*)"', marker),
            "$1",
        )

    def serialize(value: Column) -> Column:
        is_inexact = value.isNotNull() & text.rlike(_INEXACT_NUMBER)
        return F.when(is_inexact, let(F.md5(text), serialize_losslessly)).otherwise(
            F.to_json(value)
        )

    return let(_parse_json_strict(text), serialize)


def _parse_json_strict(text: Column) -> Column:
    """Parse exactly one JSON value, appending a sentinel to detect trailing content that Spark's parser would ignore."""

    def parse(sentinel: Column) -> Column:
        def extract_value(pair: Column) -> Column:
            return F.when(
                F.try_variant_get(pair, "$[1]", "string") == sentinel,
                F.try_variant_get(pair, "$[0]", "variant"),
            )

        return let(
            F.try_parse_json(
                F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
            ),
            extract_value,
        )

    return let(F.md5(text), parse)


def _number(token: Column) -> Column:
    """Normalize a number token from its significant digits and decimal point position.

    Nonzero numbers with an exponent of 19 or more digits are left unchanged.
    """
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(token, _NUMBER, group) for group in range(1, 5)
    )
    unpadded = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    shift = (
        F.when(exponent == "", 0)
        .otherwise(exponent.try_cast("decimal(18, 0)"))
        .cast("bigint")
    )

    def format_number(number: Column) -> Column:
        digits = number["digits"]
        point = number["point"]
        num_digits = F.length(number["digits"])
        mantissa = F.regexp_replace(digits, r"^\d(?=\d)", "$0.")
        unsigned = (
            F.when(
                ~point.between(-_MAX_ZEROS, num_digits + _MAX_ZEROS),
                F.format_string("%se%d", mantissa, point - 1),
            )
            .when(
                point >= num_digits,
                F.concat(digits, F.repeat(F.lit("0"), point - num_digits)),
            )
            .when(
                point > 0,
                F.concat(
                    F.left(digits, point), F.lit("."), F.substr(digits, point + 1)
                ),
            )
            .when(
                point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
            )
        )
        return F.when(num_digits == 0, "0").otherwise(
            F.coalesce(F.concat(sign, unsigned), token)
        )

    point = F.length(unpadded) - F.length(fraction) + shift
    return let(
        F.struct(F.rtrim(unpadded, F.lit("0")).alias("digits"), point.alias("point")),
        format_number,
    )
