"""Column expressions for validating and serializing JSON."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A key absent from all documents. Spark tolerates errors in fields it reads, but not in skipped ones.
_END_SENTINEL = "__end_of_document__"


def is_json_object(column: str) -> Column:
    """Return whether the column contains exactly one well-formed JSON object. Never null.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text
    is wrapped in an array followed by a sentinel, which is parsed as the second element only if the
    text is one complete value. The sentinel is the text's own hash, which the text cannot contain.
    """
    digest = F.xxhash64(column).cast("string")
    wrapped = F.concat(
        F.lit("["), column, F.lit(f',{{"{_END_SENTINEL}":"'), digest, F.lit('"}]')
    )
    items = F.from_json(
        wrapped, f"array<struct<{_END_SENTINEL}: string>>", _STRICT_JSON_OPTIONS
    )
    return F.coalesce(
        F.col(column).rlike(r"^\s*\{") & (F.get(items, 1)[_END_SENTINEL] == digest),
        F.lit(False),
    )


def to_json_record(*columns: str | Column) -> Column:
    """Serialize the columns as a JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def json_value(value: Column | str) -> Column:
    """Serialize a value as JSON. Null becomes the string ``null``."""
    json_array = F.to_json(F.array(value))
    return F.substring(json_array, 2, F.length(json_array) - 2)


def json_member(name: str) -> Column:
    """Serialize a column as a JSON key-value pair, keyed by the column name."""
    return F.concat(F.lit(f"{json.dumps(name)}:"), json_value(name))


def json_object(members: Column) -> Column:
    """Build a JSON object from an array of serialized key-value pairs, skipping null elements."""
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))
