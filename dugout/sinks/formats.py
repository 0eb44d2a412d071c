"""CSV and JSON serialisation for the published files.

Serialisation is the most expensive step of publishing, and much of the output repeats across
records: a player-week appears in every league, and a team's names in every gameweek. A table may
therefore provide *fragments*: groups of consecutive fields serialised once, before being replicated.
Records assembled from fragments are byte-identical to records serialised in full.
"""

import json
import math
import operator
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegralType,
    StructField,
    StructType,
)

from dugout.functions.documents import to_json_record

JSON_OPENING = "["
JSON_SEPARATOR = ",\n"
JSON_CLOSING = "]\n"

# RFC 4180 without whitespace trimming; nulls and empty strings are both written as an empty field.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_EMPTY_MAPPING = MappingProxyType({})

# Maps column names to output field names, where they differ.
ColumnAliases = Mapping[str, str]

# Maps each fragment column to the consecutive fields serialised in it.
Fragments = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class FileFormat:
    """File layout: ``opening``, each row's ``record`` joined by ``separator``, then ``closing``.

    An ``opening`` that varies by league is given as a Column and read from the file's first row.
    """

    name: str
    record: Column
    opening: Column | str
    separator: str = ""
    closing: str = ""


def json_array(name: str, record: Column) -> FileFormat:
    """Build the format for a JSON array with one record per line."""
    return FileFormat(name, record, JSON_OPENING, JSON_SEPARATOR, JSON_CLOSING)


def json_format(
    name: str,
    fields: StructType,
    titles: ColumnAliases,
    fragments: Fragments = _EMPTY_MAPPING,
) -> FileFormat:
    """Build the format for a JSON array of objects with the given fields, including nulls."""
    if not fragments:
        return json_array(name, _to_json_object(fields, titles))
    members = _pieces(
        fields, fragments, "json", lambda schema: _to_json_members(schema, titles)
    )
    return json_array(
        name, F.concat(F.lit("{"), _join_with_commas(members), F.lit("}"))
    )


def csv_format(
    name: str,
    fields: StructType,
    titles: ColumnAliases,
    fragments: Fragments = _EMPTY_MAPPING,
) -> FileFormat:
    """Build the CSV format for the given fields, with a header. Booleans are written as True/False."""
    if fragments:
        line = _join_with_commas(_pieces(fields, fragments, "csv", _to_csv_cells))
    else:
        line = _to_csv_row(fields)
    header = ",".join(titles.get(field, field) for field in fields.names)
    return FileFormat(name, F.concat(line, F.lit("\n")), f"{header}\n")


def with_fragments(
    df: DataFrame, fragments: Fragments, titles: ColumnAliases = _EMPTY_MAPPING
) -> DataFrame:
    """Add a column for each fragment, serialised as both CSV and JSON."""
    schemas = {
        name: StructType([df.schema[f] for f in field_names])
        for name, field_names in fragments.items()
    }
    return df.withColumns(
        {
            name: _build_fragment(
                _to_csv_cells(schema), _to_json_members(schema, titles)
            )
            for name, schema in schemas.items()
        }
    )


def label_fragment(field: str) -> Column:
    """Build the fragment for a single string field, which must be non-null and alphanumeric."""
    return _build_fragment(
        F.col(field), F.concat(F.lit(f'{json.dumps(field)}:"'), field, F.lit('"'))
    )


def to_json_value(field: StructField) -> Column:
    """Serialise a scalar field as a JSON value. Numbers and nulls bypass the JSON writer."""
    if _is_numeric(field):
        return _to_json_number(field)
    serialised = F.btrim(F.to_json(F.array(field.name)), F.lit("[]"))
    return F.when(F.isnull(field.name), "null").otherwise(serialised)


def to_csv_cell(field: StructField) -> Column:
    """Serialise a scalar field as a cell for ``to_csv_line``. Numbers never need quoting."""
    text = _number_to_string(field.name, "")
    return text if _is_numeric(field) else _quote_csv(text)


def to_csv_line(cells: Iterable[Column], extra_values: Column) -> Column:
    """Build a CSV line from serialised ``cells``, then an array of ``extra_values`` not in the schema."""
    extra_cells = F.transform(
        extra_values, lambda text: _quote_csv(F.coalesce(text, F.lit("")))
    )
    return F.concat(F.concat_ws(",", *cells, extra_cells), F.lit("\n"))


def _quote_csv(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[",\r\n]'), quoted).otherwise(text)


def _build_fragment(csv_cells: Column, json_members: Column) -> Column:
    return F.struct(csv_cells.alias("csv"), json_members.alias("json"))


def _pieces(
    fields: StructType,
    fragments: Fragments,
    format_name: str,
    serialise: Callable[[StructType], Column],
) -> Iterator[Column]:
    """Yield the precomputed fragments in schema order, serialising any other fields inline."""
    fragment_by_field = {
        field: name for name, field_names in fragments.items() for field in field_names
    }
    for name, group in groupby(fields, lambda field: fragment_by_field.get(field.name)):
        yield F.col(name)[format_name] if name else serialise(StructType(list(group)))


def _join_with_commas(parts: Iterable[Column]) -> Column:
    return F.concat(*[text for part in parts for text in (F.lit(","), part)][1:])


def _is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, IntegralType | DoubleType)


def _all_numeric(fields: StructType) -> bool:
    return all(map(_is_numeric, fields))


def _all_null(fields: StructType) -> Column:
    return reduce(operator.and_, map(F.isnull, fields.names))


def _number_to_string(field: str, null_value: str) -> Column:
    return F.coalesce(F.col(field).cast("string"), F.lit(null_value))


def _to_json_number(field: StructField) -> Column:
    """Serialise a number. JSON cannot represent NaN or infinity, so quote them as Spark does."""
    unquoted = _number_to_string(field.name, "null")
    if isinstance(field.dataType, IntegralType):
        return unquoted
    quoted = F.concat(F.lit('"'), F.col(field.name).cast("string"), F.lit('"'))
    return F.when(F.abs(field.name) >= math.inf, quoted).otherwise(unquoted)


def _to_json_object(fields: StructType, titles: ColumnAliases) -> Column:
    return to_json_record(
        *(F.col(field).alias(titles.get(field, field)) for field in fields.names)
    )


def _to_json_members(fields: StructType, titles: ColumnAliases) -> Column:
    keys = [
        f"{json.dumps(titles.get(name, name), ensure_ascii=False)}:"
        for name in fields.names
    ]
    if _all_numeric(fields):
        return _join_with_commas(
            map(F.concat, map(F.lit, keys), map(_to_json_number, fields))
        )
    when_all_null = F.when(_all_null(fields), ",".join(f"{key}null" for key in keys))
    return when_all_null.otherwise(
        F.btrim(_to_json_object(fields, titles), F.lit("{}"))
    )


def _to_csv_row(fields: StructType, *leading_cols: Column) -> Column:
    boolean_cols = [field.name for field in fields if field.dataType == BooleanType()]
    columns = (
        F.initcap(F.col(c).cast("string")) if c in boolean_cols else c
        for c in fields.names
    )
    return F.to_csv(F.struct(*leading_cols, *columns), _CSV_OPTIONS)


def _to_csv_cells(fields: StructType) -> Column:
    """Serialise fields as comma-separated CSV cells.

    Spark formats a row's first cell differently, so a placeholder is prepended and then stripped.
    """
    if _all_numeric(fields):
        return _join_with_commas(_number_to_string(field, "") for field in fields.names)
    when_all_null = F.when(_all_null(fields), "," * (len(fields) - 1))
    return when_all_null.otherwise(
        F.substr(_to_csv_row(fields, F.lit(0)), F.lit(len("0,") + 1))
    )
