"""Parse JSON fields with `from_json` while preserving their original JSON types.

On its own, `from_json` is too permissive to validate a feed: it accepts the string "NaN" as a
number, coerces any value to a string, and ignores trailing content after the first document. Two
preprocessing steps make the parsing strict.

* Each string `"abc"` becomes `"abc|"` and each number `12` becomes `"|12"`. Fields are then read
  as strings, called tokens here, and the position of the pipe encodes the original type.
* The document is wrapped in an array, followed by a sentinel. The sentinel's key has no pipe, so
  the input cannot spoof it, and it comes second only if exactly one complete document precedes it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    left,
    length,
    lit,
    map_entries,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tickloom.functions.columns import ColumnOrName

NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"

_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_BARE_NUMBER = rf"(?<![\d.])({NUMBER_PATTERN}|NaN|-?Infinity)(?=\s*+[,}}\]])"
_END_SENTINEL = '{"_end":""}'
_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: ColumnOrName, fields: Sequence[str]) -> Column:
    """Parse into a struct with one token per field; null unless the text is one JSON object."""
    parsed = _parse_document(
        text, _tokens(fields, "|"), _END_SENTINEL, lambda obj: obj["_end"]
    )
    return parsed.cast(_tokens(fields))


def parse_object_array(text: ColumnOrName, fields: Sequence[str]) -> Column:
    """Parse into an array of token structs; null unless the text is one JSON array of objects."""
    parsed = _parse_document(
        text,
        ArrayType(_tokens(fields, "|")),
        f"[{_END_SENTINEL}]",
        lambda arr: get(arr, 0)["_end"],
    )
    objects = _null_unless(
        parsed, lambda items: forall(items, lambda item: item.isNotNull())
    )
    return objects.cast(ArrayType(_tokens(fields)))


def parse_fields(text: ColumnOrName) -> Column:
    """Return each field's `name` and `token` in order; null unless the text is one JSON object."""
    schema = MapType(StringType(), StringType())
    parsed = _parse_document(text, schema, _END_SENTINEL, lambda obj: obj["_end"])
    return transform(
        map_entries(parsed),
        lambda field: struct(
            as_text(field["key"]).alias("name"), field["value"].alias("token")
        ),
    )


def field_names(text: ColumnOrName) -> Column:
    return parse_fields(text)["name"]


def is_string(token: Column) -> Column:
    """Check for a JSON string. Like `is_number`, return null for a missing field or JSON null."""
    return token.endswith("|")


def is_number(token: Column) -> Column:
    """Check for a JSON number, allowing unquoted NaN and Infinity as Python producers emit them."""
    return token.startswith("|") & ~is_string(token)


def as_number(token: Column) -> Column:
    """Convert a number token to a double; null for other types."""
    return when(is_number(token), substr(token, lit(2)).try_cast("double"))


def as_text(token: Column) -> Column:
    """Return the text of a string or number token; null for other types."""
    content = when(is_string(token), left(token, length(token) - 1))
    return content.when(is_number(token), substr(token, lit(2)))


def _tokens(fields: Sequence[str], suffix: str = "") -> StructType:
    names = [name + suffix for name in fields] + ["_end"]
    return StructType([StructField(name, StringType()) for name in names])


def _parse_document(
    text: ColumnOrName,
    schema: DataType,
    sentinel: str,
    get_end_field: Callable[[Column], Column],
) -> Column:
    tagged = regexp_replace(text, f"{_STRING}|{_BARE_NUMBER}", '"$1|$2"')
    wrapped = concat(lit("["), tagged, lit(f",{sentinel}]"))
    parsed = from_json(wrapped, ArrayType(schema), _OPTIONS)
    return get(
        _null_unless(parsed, lambda pair: get_end_field(get(pair, 1)).isNotNull()), 0
    )


def _null_unless(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return `value` if it satisfies `predicate`, else null. The value is evaluated only once."""
    return get(F.filter(array(value), predicate), 0)
