"""Strict parsers for numbers and JSON in string columns. Invalid input yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from starcast.functions.columns import finite_or_null

_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


def decimal_number(text: Column) -> Column:
    """Parse a finite decimal number. A plain cast would also accept ``NaN``, ``inf``, ``4f`` and ``0x1p2``."""
    return F.when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object.

    Spark's parser ignores anything after the first value, so the text is parsed as the first of two array
    elements. The second is a checksum sentinel, reached only if the text is complete and has no trailing content.
    """
    checksum = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"items":['), text, F.lit(',{"_checksum":"'), checksum, F.lit('"}]}')
    )
    parsed = F.from_json(
        wrapped,
        "items array<struct<_checksum: string>>, _corrupt_record string",
        _STRICT_JSON,
    )

    def is_fully_parsed(record: Column) -> Column:
        return record["_corrupt_record"].isNull() & F.get(record["items"], 1)[
            "_checksum"
        ].eqNullSafe(checksum)

    return text.rlike(r"\A\s*\{") & F.exists(F.array(parsed), is_fully_parsed)


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant: string, boolean, number, object, array or null."""
    type_name = F.lower(F.substring_index(F.schema_of_variant(value), "<", 1))
    return (
        F.when(type_name.isin("string", "boolean", "object", "array"), type_name)
        .when(type_name != "void", "number")
        .otherwise("null")
    )


def parse_json_fields(text: Column, schema: StructType) -> Column:
    """Generator: extract the schema's fields from a JSON object, leaving scalars as variants for ``typed_field``.

    Using a generator prevents the optimizer from repeating the parse for every field and filter.
    """
    variant_schema = StructType(
        [
            StructField(f.name, VariantType()) if _is_scalar_type(f.dataType) else f
            for f in schema
        ]
    )
    return F.inline(F.array(F.from_json(text, variant_schema, _STRICT_JSON)))


def typed_field(field: StructField) -> Column:
    """Cast a column from ``parse_json_fields`` to its declared type, returning null on a JSON type mismatch."""
    value = F.col(field.name)
    if not _is_scalar_type(field.dataType):
        return value
    if isinstance(field.dataType, DoubleType):
        type_matches = json_type(value) == "number"
    else:
        type_matches = F.schema_of_variant(value) == (
            "STRING" if isinstance(field.dataType, StringType) else "BIGINT"
        )
    return F.when(type_matches, value.try_cast(field.dataType)).alias(field.name)


def _is_scalar_type(data_type: DataType) -> bool:
    return isinstance(data_type, StringType | DoubleType | IntegralType)
