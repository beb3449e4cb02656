"""Strict parsing of the top-level fields of a JSON object.

``from_json`` accepts malformed messages in two ways: it coerces numbers and objects to text in
string fields, and it ignores trailing content after the first value. To detect both, every string
in the input, including field names, is prefixed with a marker before parsing. A value was a JSON
string if and only if it has the marker. A sentinel with an unmarked field name, which cannot occur
in the marked input, is then appended and is only reached if there is no trailing content.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

_MARKER = "@"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` once. Use ``get_json_field`` to extract the fields of ``schema`` from the result."""
    marked_text = F.regexp_replace(text, _STRING_PATTERN, f'"{_MARKER}$1')
    fields = [StructField(_MARKER + field.name, field.dataType) for field in schema]
    element_schema = StructType([*fields, StructField("end", BooleanType())])
    array_with_sentinel = F.concat(F.lit("["), marked_text, F.lit(',{"end":true}]'))
    return F.from_json(
        array_with_sentinel, ArrayType(element_schema), _STRICT_JSON_OPTIONS
    )


def get_json_field(parsed: Column, field: StructField) -> Column:
    """Return a string or integer field, or null on a type mismatch or if the input was not a single object."""
    value = F.when(F.get(parsed, 1)["end"], F.get(parsed, 0)[_MARKER + field.name])
    if field.dataType != StringType():
        return value
    return F.when(value.startswith(_MARKER), F.substr(value, F.lit(2)))
