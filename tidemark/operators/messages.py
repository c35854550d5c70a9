"""Messages: one UTF-8 JSON array of flat records per page.

Packing works on each page row's items array with higher-order functions, so no shuffle is
needed; parsing reads every field as text and converts the time fields with the same strict
ISO-8601 rule used everywhere else.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import iso_instant, lenient_int
from tidemark.functions.json_text import numbers_as_text
from tidemark.operators.items import flat_struct, is_valid
from tidemark.records import COLUMNS, INT_COLUMNS, TIME_COLUMNS, wire_text_schema

JSON_OPTIONS = {"ignoreNullFields": "false"}
STRICT_JSON = {"allowSingleQuotes": "false"}


def pack_items(items: Column, keep: Callable[[Column], Column] | None = None) -> Column:
    """The message bytes for one page: its valid items (optionally also passing ``keep``), in
    item order, as a JSON array of flat records with every field present."""
    def wanted(x: Column) -> Column:
        return is_valid(x) if keep is None else (is_valid(x) & keep(x))

    records = F.transform(F.filter(items, wanted), flat_struct)
    return F.encode(F.to_json(records, JSON_OPTIONS), "UTF-8")


def pack_json_arrays(chosen: DataFrame, keep: Callable[[Column], Column] | None = None) -> DataFrame:
    """(run_id, page_offset, value) for every chosen page; a page without survivors gives ``[]``."""
    return chosen.select("run_id", "page_offset", pack_items(F.col("items"), keep).alias("value"))


def decode_records(value: Column | str) -> Column:
    """The message's records as an array of text structs, or NULL when the value does not decode
    (NULL, not JSON, truncated, or an element that is neither an object nor null).  A bare
    object reads as a one-element array.

    The text is read as the only element of an array around it, so text after the message's own
    end, or a second array, makes it invalid instead of being ignored."""
    v = F.col(value) if isinstance(value, str) else value
    text = v.cast("string")
    around = F.concat(F.lit("["), numbers_as_text(text), F.lit("]"))
    records = T.ArrayType(wire_text_schema())

    def only(parsed: Column) -> Column:
        return F.get(F.filter(F.array(parsed), lambda p: F.size(p) == 1), F.lit(0))

    bare = only(F.from_json(around, records, STRICT_JSON))
    return F.when(text.rlike(r"^\s*\{"), bare).otherwise(F.get(only(F.from_json(around, T.ArrayType(records), STRICT_JSON)), F.lit(0)))


def parse_json_arrays(messages: DataFrame) -> DataFrame:
    """msg_offset, records, n_records and n_null for every message."""
    records = decode_records("value")
    return messages.select("msg_offset", records.alias("records")).select(
        "msg_offset",
        "records",
        F.when(F.col("records").isNotNull(), F.size("records")).alias("n_records"),
        F.when(F.col("records").isNotNull(), F.size(F.filter("records", lambda x: x.isNull()))).alias("n_null"),
    )


def explode_records(parsed: DataFrame) -> DataFrame:
    """One row per array element: msg_offset, pos and the record struct (NULL for a null element)."""
    return parsed.select("msg_offset", F.posexplode("records").alias("pos", "record"))


def typed_times(record: Column) -> list[Column]:
    """The record's 29 fields with the five time fields parsed into instants."""
    return [
        (iso_instant(record[c]) if c in TIME_COLUMNS else record[c]).alias(c) for c in COLUMNS
    ]


def expand_struct(exploded: DataFrame) -> DataFrame:
    """msg_offset, pos and the 29 record fields as top-level columns (times as instants)."""
    return exploded.select("msg_offset", "pos", *typed_times(F.col("record")))


def cast_ints(df: DataFrame) -> DataFrame:
    """Cast the four id and code fields from text to INT (NULL for unreadable values)."""
    return df.withColumns({c: lenient_int(c) for c in INT_COLUMNS})


def typed_records(messages: DataFrame) -> DataFrame:
    """From raw messages to typed records: msg_offset, pos and the 29 typed record fields."""
    return cast_ints(expand_struct(explode_records(parse_json_arrays(messages))))
