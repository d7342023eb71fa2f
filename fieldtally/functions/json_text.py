"""Strict validation and precision-preserving parsing of JSON strings.

On its own, ``from_json`` ignores trailing content after the first value, returns partial results for
truncated documents, and round-trips fractional numbers through a double.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    lit,
    regexp_replace,
)
from pyspark.sql.types import DataType

# JSON and CSV options that preserve a timestamp's instant and microsecond precision.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# A random field name, so input data cannot spoof it.
_SENTINEL = f"seal_{uuid.uuid4().hex}"
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_EMPTY_JSON_PATTERN = rf"\A{_WHITESPACE_PATTERN}(?:null|\[{_WHITESPACE_PATTERN}\]|\{{{_WHITESPACE_PATTERN}\}}){_WHITESPACE_PATTERN}\z"
# Matches the end of a field name followed by a floating-point literal. A quote after a
# letter always closes a string, so this cannot match inside a string value.
_FLOAT_FIELD_PATTERN = r'"(?<=\w")\s*+:\s*+(-?\d++[.eE][-+\deE]*+)'


def is_object(text: Column) -> Column:
    """Return whether the text is exactly one complete JSON object; never null."""
    return _parse_single_value(text, in_array=False).isNotNull()


def is_array_of_objects(text: Column) -> Column:
    """Return whether the text is exactly one complete JSON array containing only objects; never null."""
    elements = _parse_single_value(text, in_array=True)
    return coalesce(forall(elements, lambda element: element.isNotNull()), lit(False))


def is_empty_json(text: Column) -> Column:
    """Return whether the text is JSON null, an empty array or an empty object."""
    return text.rlike(_EMPTY_JSON_PATTERN)


def parse_json(text: Column, schema: DataType | str) -> Column:
    """Parse valid JSON, keeping numbers verbatim in string fields. Fields that do not match the schema are null."""
    return from_json(regexp_replace(text, _FLOAT_FIELD_PATTERN, '":"$1"'), schema)


def _parse_single_value(text: Column, *, in_array: bool) -> Column:
    """Parse exactly one JSON object, or one array of objects if ``in_array``; return null for anything else.

    The text is wrapped in an array and followed by a sentinel. The sentinel is the second element only if the
    text is exactly one value, and the input cannot spoof the sentinel or the array's field name.
    """
    value_schema = f"struct<{_SENTINEL}: boolean>"
    sentinel_json = f'{{"{_SENTINEL}":true}}'
    if in_array:
        value_schema = f"array<{value_schema}>"
        sentinel_json = f"[{sentinel_json}]"
    wrapped = concat(lit(f'{{"{_SENTINEL}":['), text, lit(f",{sentinel_json}]}}"))
    envelope = from_json(
        wrapped,
        f"{_SENTINEL} array<{value_schema}>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def is_valid(parsed: Column) -> Column:
        second_element = get(parsed[_SENTINEL], 1)
        return (
            parsed.corrupt.isNull()
            & (get(second_element, 0) if in_array else second_element)[_SENTINEL]
        )

    # Using a higher-order function makes Spark parse the text once, however many fields are accessed.
    return get(get(F.filter(array(envelope), is_valid), 0)[_SENTINEL], 0)
