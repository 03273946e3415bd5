"""JSON Lines text <-> feed fields, with Spark's JSON functions.

Reading keeps every field as text: a JSON string gives its decoded value, a
number the literal text it was written with (``NaN`` and ``1.50`` included),
``true``/``false`` their text. Conversion to numbers happens later, in the
cleaning rules, so one quoted number cannot turn a whole column into text the
way schema inference would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "﻿"


def strip_bom(line: Column) -> Column:
    """Drop one leading byte-order mark."""
    return F.regexp_replace(line, "^" + BOM, "")


def is_blank(line: Column) -> Column:
    """Empty or white space only."""
    return F.coalesce(line.rlike(r"^\s*$"), F.lit(True))


# The inside of a JSON string with its closing quote.
_INSIDE = r'[^"\\]*+(?:\\.[^"\\]*+)*+"'
_SCALAR = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|NaN|[+-]?Infinity|[+-]?INF|true|false"
# A key with a bare scalar, or else any other string. So the text inside strings is never taken for a key.
_KEY_WITH_SCALAR = '(")(' + _INSIDE + r"\s*+:\s*+)(" + _SCALAR + r')(?=\s*[,}])|("' + _INSIDE + ")"


def quote_scalars(text: Column) -> Column:
    """JSON text in which every bare number, NaN, true and false that a key names is a string, as it was written.

    Spark would read 1.50 as 1.5 otherwise. Nulls, nesting and invalid tokens stay.
    """
    # Groups 1 to 3 are empty for other strings, and so are the quotes around the scalar.
    return F.regexp_replace(text, _KEY_WITH_SCALAR, "$1$2$1$3$1$4")


def _only_object(text: Column, kind: T.DataType) -> Column:
    """The one JSON object of a text, read as ``kind``; null if the text isn't one object."""
    # Read as the only element of an array, so that anything beside one object is an error.
    options = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(kind), options)
    # The filter makes the array a value that is parsed once and read twice.
    single = F.get(F.filter(F.array(items), lambda x: F.size(x) == 1), F.lit(0))
    return F.when(text.rlike(r"^\s*\{"), F.get(single, F.lit(0)))


def json_entries(line: Column) -> Column:
    """An array with key and value of every top-level entry of a JSON object; null for other lines.

    Strings begin with ``s``, other values are as written, and nested ones are their JSON text.
    """
    marked = F.regexp_replace(strip_bom(line), '"(' + _INSIDE + ")", '"s$1')
    entries = _only_object(quote_scalars(marked), T.MapType(T.StringType(), T.StringType()))
    return F.transform(F.map_entries(entries), lambda x: F.struct(F.substring(x["key"], 2, 1 << 30).alias("key"), x["value"].alias("value")))


def parse_json_fields(line: Column, fields: list[str]) -> Column:
    """One JSON object per line as a struct of text fields; null for a line that isn't a single JSON object.

    A leading byte-order mark is dropped. Keys match exactly and at the top level alone; keys not asked for are ignored.
    """
    return _only_object(quote_scalars(strip_bom(line)), T.StructType([T.StructField(f, T.StringType()) for f in fields]))


# Double fields of the feed whose NaN or infinite values must stay bare JSON tokens.
_FLOAT_FIELDS = ("unit_price", "price", "order_amount", "amount")


def render_json_line(df_columns: list[str]) -> Column:
    """One JSON object per row with every listed column present, nulls written out.

    Numbers are written as JSON numbers that read back to the same value; NaN and
    infinities are written as the bare tokens ``NaN``, ``Infinity`` and ``-Infinity``.
    """
    js = F.to_json(F.struct(*[F.col(c) for c in df_columns]), {"ignoreNullFields": "false"})
    keys = "|".join(c for c in _FLOAT_FIELDS if c in df_columns)
    if keys:
        js = F.regexp_replace(js, '"(' + keys + ')":"(NaN|Infinity|-Infinity)"', '"$1":$2')
    return js
