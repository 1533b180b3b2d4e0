"""Strict parsing of individual CSV lines.

Spark's built-in CSV functions are permissive: they accept unclosed quotes and parse `1d` or ` 12` as numbers.
Deliveries must be validated line by line, so these expressions accept only the specified formats.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens treated as null in non-string columns.
MISSING_TOKENS = ("", "NA", "NaN")

# Regex for the valid values of each Spark type.
_TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]++",
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "boolean": r"(?i:true|false)",
}

# Matches a quoted field (inner quotes doubled), an unquoted field or an empty field. Possessive quantifiers keep
# matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|'
_UNCLOSED_QUOTE_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'

# Bit flags for the value types seen in a column during type inference.
_INTEGER, _DECIMAL, _BOOLEAN, _TEXT = 1, 2, 4, 8


def _unquote(field: Column) -> Column:
    inner_text = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields. Return null if a quote is unclosed or text follows a closing quote."""
    terminated_line = F.concat(line, F.lit(","))
    is_well_formed = terminated_line.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)++\z")
    raw_fields = F.regexp_extract_all(
        terminated_line, F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, F.transform(raw_fields, _unquote)
    )


def ends_inside_quotes(line: Column) -> Column:
    """Return true if the line's last field has an unclosed quote."""
    return line.rlike(
        rf'\A(?:(?:{_UNCLOSED_QUOTE_PATTERN}"[^,]*+|[^",][^,]*+|),)*+{_UNCLOSED_QUOTE_PATTERN}\z'
    )


def split_header(line: Column) -> Column:
    """Split a header line into fields, stripping any leading byte order mark (BOM)."""
    return split_fields(F.regexp_replace(line, "\\A\ufeff", ""))


def is_missing(field: Column) -> Column:
    return field.isin(*MISSING_TOKENS)


def matches_type(field: Column, data_type: str) -> Column:
    """Return true if the field is a valid `data_type` value. Integers must also be in range."""
    is_well_formed = field.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z")
    if data_type in ("int", "bigint"):
        return is_well_formed & field.try_cast(data_type).isNotNull()
    return is_well_formed


def is_parseable(field: Column, data_type: str) -> Column:
    """Return true if the field is a missing-value token or a valid `data_type` value."""
    return is_missing(field) | matches_type(field, data_type)


def parse_field(field: Column, data_type: str) -> Column:
    """Cast a parseable field to `data_type`. In string columns only empty fields become null; `NA` is preserved."""
    if data_type == "string":
        return F.when(field != "", field)
    return F.when(~is_missing(field), field.try_cast(data_type))


def collect_value_types(field: Column) -> Column:
    """Aggregate the observed value types into a bitmask for `narrowest_type`, ignoring missing values."""
    type_flag = (
        F.when(matches_type(field, "bigint"), _INTEGER)
        .when(matches_type(field, "double"), _DECIMAL)
        .when(matches_type(field, "boolean"), _BOOLEAN)
        .when(~is_missing(field), _TEXT)
    )
    return F.bit_or(type_flag)


def narrowest_type(type_mask: Column) -> Column:
    """Return the first of bigint, double and boolean that fits all types in the mask, else string (also if empty)."""
    return (
        F.when(type_mask == _INTEGER, "bigint")
        .when(type_mask.isin(_DECIMAL, _INTEGER | _DECIMAL), "double")
        .when(type_mask == _BOOLEAN, "boolean")
        .otherwise("string")
    )
