"""Parse user and business profiles from JSON Lines. A type mismatch nulls only the affected field."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcast.functions.parsing import (
    is_json_object,
    parse_json_fields,
    json_type,
    typed_field,
)
from starcast.plans.joins import materialize_if_large
from starcast.sources.tables import BUSINESS_FIELDS, USER_FIELDS
from starcast.sources.text_lines import ParseResult


def parse_user_lines(lines: DataFrame) -> ParseResult:
    """Parse user JSON lines. Accepted records use the ``user_profiles`` schema, with ``line_id`` as ``seq``."""
    return _parse(lines, USER_FIELDS, "user_id")


def parse_business_lines(lines: DataFrame) -> ParseResult:
    """Parse business JSON lines. Accepted records use the ``business_profiles`` schema, with ``line_id`` as ``seq``."""
    return _parse(lines, BUSINESS_FIELDS, "business_id")


def count_attribute_values(business_lines: DataFrame) -> DataFrame:
    """Count lines by attribute, JSON type and value, without assuming a fixed attribute schema."""

    def describe_attribute(entry: Column) -> Column:
        value_type = json_type(entry["value"])
        value_text = F.when(
            value_type.isin("string", "boolean"), entry["value"].cast("string")
        ).otherwise("")
        return F.struct(
            entry["key"].alias("attribute"),
            value_type.alias("json_type"),
            value_text.alias("value_text"),
        )

    return (
        business_lines.filter(is_json_object(F.col("line")))
        .select(
            parse_json_fields(
                F.col("line"), StructType.fromDDL("attributes map<string, variant>")
            )
        )
        .select(
            F.inline(
                F.array_distinct(
                    F.transform(F.map_entries("attributes"), describe_attribute)
                )
            )
        )
        .groupBy("attribute", "json_type", "value_text")
        .agg(F.count("*").alias("line_count"))
    )


def _parse(lines: DataFrame, schema_ddl: str, id_column: str) -> ParseResult:
    schema = StructType.fromDDL(schema_ddl)
    parsed = lines.select("*", parse_json_fields(F.col("line"), schema))
    reason = F.when(
        ~is_json_object(F.col("line")),
        F.when(F.trim("line") == "", "blank").otherwise("bad_json"),
    ).when(F.coalesce(id_column, F.lit("")) == "", "no_id")
    validated = parsed.select(*lines.columns, *map(typed_field, schema)).withColumn(
        "reason", reason
    )
    # Nulling the raw text of accepted lines keeps the result small; materializing avoids reparsing for rejected lines.
    validated = materialize_if_large(
        validated.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    )
    return ParseResult(
        accepted=validated.filter(F.col("reason").isNull()).select(
            F.col("line_id").alias("seq"), *schema.names
        ),
        rejected=validated.filter(F.col("reason").isNotNull()).select(
            *lines.columns, "reason"
        ),
    )
