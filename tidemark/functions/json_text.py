"""JSON whose numbers keep their literal text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything up to the next number outside a string, then that number.
NUMBER_OUTSIDE_STRINGS = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)'
)


def numbers_as_text(json: Column) -> Column:
    """The same JSON with every number as a string, so that reading it as text keeps `1.10` and `1e3`."""
    return F.regexp_replace(json, F.lit(NUMBER_OUTSIDE_STRINGS), F.lit('$1"$2"'))
