"""Reading fields of JSON text held in string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Only what the JSON standard allows.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_string_field(col: str | Column, key: str) -> Column:
    """The decoded string value of ``key`` in a JSON object, else ``''``.

    Gives ``''`` when the text is NULL, is not valid JSON, is not an object,
    lacks the key, or holds a non-string value there (numbers, objects, null).
    Of a repeated key the last value counts, as in most readers.

    Spark's parser ignores what follows a complete value. Only a lone value
    can be both an array's element and an object's field, so the text is
    parsed as each.
    """
    c = F.col(col) if isinstance(col, str) else col
    field = f"struct<`{key.replace('`', '``')}`: variant>"
    listed = F.from_json(F.concat(F.lit("["), c, F.lit("]")), f"array<{field}>", _STRICT)
    held = F.from_json(F.concat(F.lit('{"v":'), c, F.lit("}")), f"v {field}", _STRICT)["v"]
    value = held[key]
    is_string = F.schema_of_variant(value) == "STRING"
    return F.when(is_string & (F.size(listed) == 1), F.try_variant_get(value, "$", "string")).otherwise(F.lit(""))
