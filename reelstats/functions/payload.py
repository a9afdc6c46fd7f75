"""Reading message payloads: bytes to text, text to named string fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def payload_text(value: Column) -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def payload_fields(text: Column, schema: T.StructType) -> Column:
    """Parse a JSON object into a struct of string fields.

    Names match exactly and case-sensitively; other fields are ignored. A JSON
    string gives its text, a bare number or boolean its literal text, null or
    absence NULL. Anything that is not exactly one valid JSON object gives NULL.
    """
    # The parser stops after one value. Within another object, only a comma or brace can follow the text's own;
    # as the only element of an array, neither can. A text whose only closing brace is its last needs no such check.
    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    alone = (F.instr(trimmed, "}") == F.length(trimmed)) | (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
    member = F.concat(F.lit('{"payload":'), text, F.lit("}"))
    outer = T.StructType([T.StructField("payload", schema)])
    parsed = F.from_json(member, outer, {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})["payload"]
    return F.when(trimmed.startswith("{") & alone, parsed)


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object (``{}`` included), by the rule of :func:`payload_fields`."""
    return payload_fields(text, T.StructType([T.StructField("_", T.StringType())])).isNotNull()
