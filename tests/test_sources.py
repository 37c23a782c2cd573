"""Line parsers, text files and the CSV output. All lines in here, broken ones included, are made up for the tests."""

import json
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starcast.functions.parsing import decimal_number, is_json_object
from starcast.operators.features import flatten_business_profiles
from starcast.session import create_local_dataframe
from starcast.sources.profile_lines import (
    count_attribute_values,
    parse_business_lines,
    parse_user_lines,
)
from starcast.sources.rating_lines import parse_holdout_lines, parse_training_lines
from starcast.sources.text_lines import read_lines
from tests.samples import with_row_numbers
from tests.support import session_settings, collect_tuples

PREDICTION_SCHEMA = "seq bigint, user_id string, business_id string, prediction double"


def make_lines(spark, lines):
    return create_local_dataframe(
        spark, with_row_numbers(lines), "line_id bigint, line string"
    )


def evaluate(spark, column_fn, lines):
    return dict(
        make_lines(spark, lines).select("line", column_fn(F.col("line"))).collect()
    )


def test_decimal_number_parses_only_finite_decimals(spark):
    valid = {
        "4": 4.0,
        " 4.0 ": 4.0,
        "+4.": 4.0,
        "-.5": -0.5,
        "4.0e+00": 4.0,
        "1E1": 10.0,
        "007": 7.0,
    }
    invalid = ["", " ", ".", "NaN", "inf", "Infinity", "1e999", "4f", "4d", "0x1p2"]
    invalid += ["4 stars", "\t4", "4\n", "1_0", "٤", "1e"]
    assert evaluate(spark, decimal_number, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_is_json_object_matches_strict_parser(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def is_object(line):
        try:
            return isinstance(json.loads(line, parse_constant=reject_constant), dict)
        except ValueError:
            return False

    valid_json = '{"id": "a\\u00e9\\"", "n": -1.5e3, "in": {"list": [1, true, null, {}]}, "_checksum": [2]}'
    rng = random.Random(5)
    tokens = [*"{}[]\",:\\ \t0e.'x", "", "NaN", "{}", "//"]
    offsets = [rng.randrange(len(valid_json) + 1) for _ in range(4000)]
    lines = [
        valid_json[:offset]
        + rng.choice(tokens)
        + valid_json[offset + rng.randrange(3) :]
        for offset in offsets
    ]
    lines += [valid_json[:offset] for offset in range(len(valid_json) + 1)]
    lines += [
        "{}{}",
        "{},{}",
        "{}]",
        '{},{"_checksum":"1"}]',
        "[{}]",
        "null",
        "{'a':1}",
        '{"a":1,"a":2}',
        " {} \r",
    ]
    assert evaluate(spark, is_json_object, lines) == {
        line: is_object(line) for line in lines
    }


def test_training_parser_treats_first_line_as_header_and_skips_its_duplicates(spark):
    lines = [
        "u,b,1",
        "u,b,2,extra",
        "u,b,1",
        "user_id,business_id,stars",
        " ",
        "u,b",
        ",b,3",
        '"u", b,3',
    ]
    accepted, rejected = parse_training_lines(
        make_lines(spark, lines).withColumn("file_name", F.lit("a.csv"))
    )
    assert collect_tuples(accepted.drop("file_name")) == [
        (2, "u", "b", 2.0),
        (8, '"u"', " b", 3.0),
    ]
    expected_reasons = [
        (4, "bad_stars"),
        (5, "blank"),
        (6, "too_few_fields"),
        (7, "empty_id"),
    ]
    assert collect_tuples(rejected.select("line_id", "reason")) == expected_reasons


def test_headerless_files_keep_first_line(spark):
    accepted, _ = parse_training_lines(
        make_lines(spark, ["u,b,1", "u,b,1"]), has_header=False
    )
    assert collect_tuples(accepted) == [(1, "u", "b", 1.0), (2, "u", "b", 1.0)]


def test_stars_are_optional_in_holdout_pairs(spark):
    accepted, rejected = parse_holdout_lines(
        make_lines(spark, ["u,b", "user_id,business_id,stars", "u,b,n/a", "u"])
    )
    assert collect_tuples(accepted) == [(1, "u", "b", None), (3, "u", "b", None)]
    assert collect_tuples(rejected) == [(4, "u", "too_few_fields")]


def test_user_field_type_mismatch_does_not_affect_other_fields(spark):
    lines = [
        '{"fans":"4","useful":4.0,"user_id":"\\u00e9","average_stars":4,"review_count":9223372036854775807}',
        '{"user_id":"b","average_stars":"4.5","review_count":9223372036854775808,"useful":{"n":1},"fans":-2}',
        '{"user_id":7}',
        '{"user_id":""}',
        '{"user_id":"c"} trailing',
    ]
    accepted, rejected = parse_user_lines(make_lines(spark, lines))
    expected = [(1, "é", 4.0, 2**63 - 1, None, None), (2, "b", None, None, None, -2)]
    assert [row[:6] for row in collect_tuples(accepted)] == expected
    assert collect_tuples(rejected.select("line_id", "reason")) == [
        (3, "no_id"),
        (4, "no_id"),
        (5, "bad_json"),
    ]


@pytest.mark.parametrize(
    "attributes", ['"None"', '""', "7", '[{"NoiseLevel":"loud"}]', "true", "null"]
)
def test_non_object_attributes_are_treated_as_missing(spark, attributes):
    lines_df = make_lines(
        spark,
        [
            f'{{"attributes":{attributes},"business_id":"a","is_open":2147483648,"stars":3}}'
        ],
    )
    assert collect_tuples(
        flatten_business_profiles(parse_business_lines(lines_df).accepted)
    ) == [("a", 3.0, *[None] * 10)]
    assert count_attribute_values(lines_df).isEmpty()


def test_count_attribute_values_reports_every_json_type(spark):
    line = (
        '{"attributes":{"a.b":" x","B":false,"b":1e3,"":null,"o":{"inner":1},"l":[]}}'
    )
    assert collect_tuples(
        count_attribute_values(make_lines(spark, [line, line, line[:-1]]))
    ) == [
        ("", "null", "", 2),
        ("B", "boolean", "false", 2),
        ("a.b", "string", " x", 2),
        ("b", "number", "", 2),
        ("l", "array", "", 2),
        ("o", "object", "", 2),
    ]


def test_read_lines_preserves_order_across_splits_and_files(spark, tmp_path):
    lines = [f"línea {n}" if n % 7 else "" for n in range(3000)]
    (tmp_path / "a.csv").write_bytes(
        "".join(f"{line}\r\n" for line in lines[:500]).encode()
    )
    (tmp_path / "b.csv").write_bytes("\n".join(lines[500:]).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert collect_tuples(
            read_lines(spark, str(tmp_path)).drop("file_name")
        ) == with_row_numbers(lines)
