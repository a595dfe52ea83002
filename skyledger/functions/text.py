"""String formatting and CSV parsing expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
_DECIMAL_NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Concatenate the names whose condition is true, in order and separated by ', '. Returns null if none match."""
    names = F.concat_ws(
        ", ", *(F.when(condition, name) for name, condition in conditions.items())
    )
    return F.nullif(names, F.lit(""))


def format_plain_decimal(value: Column) -> Column:
    """Format a double in its shortest form with at least one decimal and no exponent, like 12.0 or -0.0004."""
    text = value.cast("string")
    exponent = F.split_part(text, F.lit("E"), F.lit(2)).try_cast("int")
    digits = F.regexp_replace(text, r"[-.]|0?E.*", "")
    sign = F.when(value < 0, "-").otherwise("")
    negative_exp_text = F.concat(
        sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits
    )
    fraction = F.coalesce(
        F.nullif(F.substr(digits, exponent + 2), F.lit("")), F.lit("0")
    )
    positive_exp_text = F.concat(
        sign, F.rpad(digits, exponent + 1, "0"), F.lit("."), fraction
    )
    return (
        F.when(~text.contains("E"), text)
        .when(exponent < 0, negative_exp_text)
        .otherwise(positive_exp_text)
    )


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields, returning null if its quoting is malformed.

    Unlike ``from_csv``, this preserves the field count, so each file can be parsed against its own header.
    """

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    terminated_line = F.concat(line, F.lit(","))
    unquoted_fields = F.transform(
        F.regexp_extract_all(terminated_line, F.lit(f"({_CSV_FIELD_PATTERN}),"), 1),
        unquote,
    )
    has_valid_quoting = terminated_line.rlike(rf"\A(?:(?:{_CSV_FIELD_PATTERN}),)++\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, unquoted_fields
    )


def is_csv_number(field: Column) -> Column:
    """Check whether a field is empty, 'NaN' or a decimal number."""
    return field.rlike(rf"\A(?:NaN|{_DECIMAL_NUMBER_PATTERN})?\z")
