"""Portal items: flattening into the flat text record, validation and the active-flag filter.

All functions here work on an item *column*, so the same expressions serve exploded rows and
higher-order functions over a page's items array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import full_address, iso_instant
from tidemark.records import (
    ACTIVE_FLAG, ADDRESS, COUNTRY, FULL_ADDRESS, KEY, NESTED_OBJECTS, RECORD_FIELDS, VERSION, active_flag_schema,
)
from tidemark.sources.portal import item_texts, parse_items

REASONS = ("missing_object", "null_address", "bad_version", "null_key")


def _source(item: Column, name: str) -> Column:
    for field, _, src in RECORD_FIELDS:
        if field == name and src is not None:
            obj, leaf = src
            return item[leaf] if obj is None else item[obj][leaf]
    raise KeyError(name)


def flat_fields(item: Column) -> list[Column]:
    """The 29 text fields of the flat record, in record order, picked out of a nested item."""
    out = []
    for name, _, src in RECORD_FIELDS:
        if src is None:
            out.append(full_address(_source(item, ADDRESS), _source(item, COUNTRY)).alias(FULL_ADDRESS))
        else:
            out.append(_source(item, name).alias(name))
    return out


def flat_struct(item: Column) -> Column:
    return F.struct(*flat_fields(item))


def item_version(item: Column) -> Column:
    return iso_instant(_source(item, VERSION))


def reject_reason(item: Column) -> Column:
    """Why an item cannot become a valid record, or NULL when it can.

    The first that applies: a NULL item or nested object; a NULL manufacturer address or country
    (the full address cannot be derived); a NULL or unparseable version; a NULL key.
    """
    missing = item.isNull()
    for obj in NESTED_OBJECTS:
        missing = missing | item[obj].isNull()
    null_address = _source(item, ADDRESS).isNull() | _source(item, COUNTRY).isNull()
    return (
        F.when(missing, F.lit("missing_object"))
        .when(null_address, F.lit("null_address"))
        .when(item_version(item).isNull(), F.lit("bad_version"))
        .when(_source(item, KEY).isNull(), F.lit("null_key"))
    )


def is_valid(item: Column) -> Column:
    return reject_reason(item).isNull()


def flatten_records(unwrapped: DataFrame) -> DataFrame:
    """Flat text records (run_id, page_offset, pos, 29 fields) of the non-NULL items."""
    return unwrapped.where(F.col("item").isNotNull()).select(
        "run_id", "page_offset", "pos", *flat_fields(F.col("item"))
    )


def split_invalid(unwrapped: DataFrame) -> DataFrame:
    """Every unwrapped item with its reject reason (NULL when valid)."""
    return unwrapped.select(
        "run_id", "page_offset", "pos",
        F.col("item")[KEY].alias(KEY),
        reject_reason(F.col("item")).alias("reason"),
    )


def write_split(unwrapped: DataFrame, folder: str) -> DataFrame:
    """Write valid items to ``outcome=valid`` and the others, with their reason, to
    ``outcome=rejected`` under ``folder`` in one pass; return both as written."""
    judged = unwrapped.withColumn("reason", reject_reason(F.col("item"))).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected")))
    judged.write.partitionBy("outcome").parquet(folder)
    return judged.sparkSession.read.schema(judged.schema).parquet(folder)


def active_items(chosen_pages: DataFrame) -> DataFrame:
    """Items of chosen pages whose active flag is JSON ``true`` (run_id, page_offset, pos, key).

    The flag is read as a JSON boolean, so ``"true"`` as a string, numbers and NULL never pass.
    """
    items = parse_items(item_texts("body"), active_flag_schema())
    return (
        chosen_pages.select("run_id", "page_offset", F.posexplode(items).alias("pos", "item"))
        .where(F.col("item")[ACTIVE_FLAG] == F.lit(True))
        .select("run_id", "page_offset", "pos", F.col("item")[KEY].alias(KEY))
    )
