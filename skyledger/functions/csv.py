"""Parsing and formatting of CSV lines with a variable number of fields.

Spark's CSV reader pads or truncates each line to fit the schema, which hides the ragged lines
that must be repaired or rejected. These expressions preserve every field.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    format_string,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

# A quote opens a quoted field only at the start of a field; anywhere else it is a literal.
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
# Temporary field delimiter used while unquoting. It cannot occur in an input line.
_BOUNDARY = "\n￿"
# A quoted field is a run of quoted spans after a delimiter; adjacent spans form an escaped quote.
_QUOTED_SPAN = rf'(?:\G|(?<={_BOUNDARY}))"([^"]*+)"(?=("?))'


def split_csv(line: Column) -> Column:
    """Split a line into unquoted fields: empty for an empty line, null for an unclosed quote."""
    # Unquoting each field separately would need a lambda, which disables whole-stage codegen.
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    unquoted = regexp_replace(array_join(raw_fields, _BOUNDARY), _QUOTED_SPAN, "$1$2")
    return (
        when(line == "", array())
        .when(~line.contains('"'), split(line, ","))
        .when(line.rlike(_RECORD), split(unquoted, _BOUNDARY))
    )


def join_csv(fields: Column) -> Column:
    """Join fields into a CSV line, quoting only those with a comma, quote or line break."""
    return array_join(transform(fields, _quote_if_needed), ",")


def _quote_if_needed(field: Column) -> Column:
    quoted = format_string('"%s"', regexp_replace(field, '"', '""'))
    return when(field.rlike('[,"\r\n]'), quoted).otherwise(field)


def field_at(fields: Column | str, index: Column | int) -> Column:
    """Return the field at a zero-based index, or null if it is empty or out of range."""
    field = get(fields, index)
    return when(field != "", field)
