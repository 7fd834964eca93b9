"""CSV line parsing and validation. The patterns never backtrack, so long lines are safe."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from onblock.functions.columns import ColumnOrName, any_of, as_column
from onblock.schema import DOUBLE, INT, STRING

_ANY_FIELD = r'(?:"[^"]*+"|[^,"]++|")*+'
_INTEGER = r"[+-]?+[0-9]++"
_DECIMAL = r"NaN|[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_NUMBER_PATTERNS = {INT: _INTEGER, DOUBLE: _DECIMAL}

# Valid field pattern for each data type. Numeric fields may be empty or quoted.
_FIELD_PATTERNS = {
    STRING: _ANY_FIELD,
    **{
        dtype: f'(?>"(?:{pattern})?+"|(?:{pattern})?+)'
        for dtype, pattern in _NUMBER_PATTERNS.items()
    },
}

# As above, but a string must have no quotes, or be quoted with embedded quotes doubled.
_STRICT_FIELD_PATTERNS = {**_FIELD_PATTERNS, STRING: '(?>(?:"[^"]*+")++|[^,"]*+)'}
_PARSER_OPTIONS = {"mode": "PERMISSIVE", "nullValue": "", "escape": '"'}

# An integer with fewer digits always fits into 32 bits.
_LONG_NUMBER = "[0-9]{10}"


def is_blank(line: ColumnOrName) -> Column:
    """True for a line that is empty or contains only spaces."""
    return F.trim(line) == ""


def split_fields(line: ColumnOrName) -> Column:
    """Split a line on commas outside double quotes, preserving the quotes."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_ANY_FIELD}),"))


def unquote_field(field: ColumnOrName) -> Column:
    """Strip a field's enclosing quotes."""
    return F.regexp_replace(field, '(?s)^"(.*)"$', "$1")


def column_name(field: Column) -> Column:
    """Normalize a header field by unquoting, trimming and lowercasing ASCII letters."""
    return F.translate(F.trim(unquote_field(field)), ascii_uppercase, ascii_lowercase)


def parse_line(line: ColumnOrName, schema: StructType) -> Column:
    """Parse a line into a struct of ``schema``, matching fields by position.

    Missing fields, empty fields and invalid numbers become null, and extra fields are ignored.
    Spark's parser would read ``12d`` as a number and fail on a very wide line, so malformed lines
    go through `repair_line` first.
    """
    line = as_column(line)
    is_well_formed = line.rlike(_build_line_pattern(schema, _STRICT_FIELD_PATTERNS))
    text = F.when(is_well_formed, line).otherwise(
        repair_line(split_fields(line), schema)
    )
    return F.from_csv(text, schema.simpleString(), _PARSER_OPTIONS)


def repair_line(fields: Column, schema: StructType) -> Column:
    """Build a valid line from `split_fields`, blanking invalid numbers and escaping stray quotes."""

    def repair_field(field: Column, position: Column) -> Column:
        def has_type(dtype: DataType) -> Column:
            return position.isin(
                [i for i, column in enumerate(schema) if column.dataType == dtype]
            )

        patterns = _STRICT_FIELD_PATTERNS.items()
        is_valid = any_of(
            has_type(dtype) & field.rlike(rf"\A{pattern}\z")
            for dtype, pattern in patterns
        )
        quoted = F.concat(
            F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(is_valid, field).when(has_type(STRING), quoted)

    positions = F.sequence(F.lit(0), F.lit(len(schema) - 1))
    return F.array_join(
        F.zip_with(F.slice(fields, 1, len(schema)), positions, repair_field), ",", ""
    )


def fits_schema(line: ColumnOrName, schema: StructType) -> Column:
    """True for a line with one field per column of ``schema``, each empty or of the column's type.

    A single regex validates the whole line. Only the rare line with a very long number is also
    split to check for integer overflow.
    """
    line = as_column(line)
    matches_pattern = line.rlike(_build_line_pattern(schema, _FIELD_PATTERNS))
    int_fields = [
        unquote_field(F.get(split_fields(line), position))
        for position, column in enumerate(schema)
        if column.dataType == INT
    ]
    overflows = any_of(
        (text != "") & text.try_cast("int").isNull() for text in int_fields
    )
    return matches_pattern & ~(line.rlike(_LONG_NUMBER) & overflows)


def _build_line_pattern(schema: StructType, patterns: dict[DataType, str]) -> str:
    return rf"\A{','.join(patterns[column.dataType] for column in schema)}\z"
