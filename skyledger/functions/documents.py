"""Strict parsing of JSON documents.

Schemas declare their leaf fields as VARIANT, which preserves a value's JSON type. With a DOUBLE or STRING leaf
the parser would coerce or drop a value of the wrong type, making it impossible to report the type mismatch.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT_RECORD_COLUMN = "_unreadable"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER_OR_NULL_PATTERN = r"(VOID|BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))"


def _parse_single_object(text: Column, element_type: str) -> Column:
    """Parse ``text`` as the SQL type ``element_type``, returning null unless it is exactly one complete JSON object.

    Spark's parsers stop after the first value and ignore what follows. The text is therefore parsed as the first
    of two array elements: the second, a checksum of the text, is only reached if there is no trailing content.
    """
    checksum = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_checksum":'), checksum, F.lit("}]"))

    def unwrap_if_valid(elements: Column) -> Column:
        return F.when(
            (F.array_size(elements) == 2)
            & (F.get(elements, 1)["_checksum"] == checksum),
            F.get(elements, 0),
        )

    parsed = F.get(
        F.transform(
            F.array(
                F.from_json(wrapped, f"array<{element_type}>", _STRICT_JSON_OPTIONS)
            ),
            unwrap_if_valid,
        ),
        0,
    )
    return F.when(text.rlike(r"\A\s*\{"), parsed)


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one complete JSON object. Never returns null."""
    return _parse_single_object(text, "struct<_checksum: string>").isNotNull()


def has_top_level_key(text: Column, key: str) -> Column:
    """Check for ``key`` in a single parse, returning null unless ``text`` is exactly one complete JSON object."""
    return F.array_contains(
        F.map_keys(_parse_single_object(text, "map<string, string>")), key
    )


def parse_object(text: Column, schema: StructType, validated: bool = False) -> Column:
    """Parse ``text`` with ``schema``, returning null unless it is exactly one JSON object; ``validated`` skips that check.

    A value that VARIANT cannot represent, such as an object with a duplicate key, becomes null and populates the
    ``CORRUPT_RECORD_COLUMN`` field.
    """
    options = _STRICT_JSON_OPTIONS | {
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN
    }
    fields = F.from_json(
        text,
        StructType([*schema, StructField(CORRUPT_RECORD_COLUMN, StringType())]),
        options,
    )
    return fields if validated else F.when(is_json_object(text), fields)


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def is_json_number(value: Column) -> Column:
    """Check whether a variant is a JSON number, a JSON null or missing."""
    return value.isNull() | F.schema_of_variant(value).rlike(
        f"^{_NUMBER_OR_NULL_PATTERN}$"
    )


def is_json_number_array(value: Column) -> Column:
    """Check whether a variant is an array containing only numbers and nulls."""
    return F.schema_of_variant(value).rlike(f"^ARRAY<{_NUMBER_OR_NULL_PATTERN}>$")


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a one-row generator to avoid re-evaluating an expensive expression in downstream filters.

    The optimiser inlines a plain projection into every filter that references it, but never inlines a generator.
    """
    return F.explode(F.array(value))
