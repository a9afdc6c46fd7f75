"""Column expressions shared by the jobs (all JVM-side except tag normalisation)."""

from reelstats.functions.numbers import parse_decimal, parse_integer
from reelstats.functions.payload import is_json_object, payload_fields, payload_text

__all__ = [
    "parse_decimal",
    "parse_integer",
    "is_json_object",
    "payload_fields",
    "payload_text",
]
