"""Where a portal's items depart from the fields that the record mapping reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.records import NESTED_OBJECTS, RECORD_FIELDS

#: The fields that a record reads, ``object.name`` where nested, and the JSON type each should have.
KNOWN_FIELDS = {".".join(filter(None, source)): "number" if kind == "int" else "string" for _, kind, source in RECORD_FIELDS if source}


def _json_type(value: Column) -> Column:
    name = F.schema_of_variant(value)
    return F.when(name.startswith("OBJECT"), "object").when(name == "VOID", "null").when(name == "STRING", "string").when(
        name.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), "number").otherwise("other")


def _fields(value: Column, prefix: str = "") -> Column:
    """(name, type) of every field of an object; none if the value is not one."""
    entries = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
    named = F.transform(entries, lambda e: F.struct(F.concat(F.lit(prefix), e["key"]).alias("name"), _json_type(e["value"]).alias("type")))
    return F.when(_json_type(value) == "object", named).otherwise(F.filter(named, lambda _: F.lit(False)))


def field_drift(chosen_pages: DataFrame) -> DataFrame:
    """run_id, field, drift (new, missing or retyped), n_items that show it, and run_items in all.

    ``chosen_pages`` has run_id and body.  Elements that are not objects are no items.  A known field
    that is null is neither missing nor retyped.
    """
    items = chosen_pages.select("run_id", F.explode(F.try_variant_get(F.try_parse_json("body"), "$.result.items", "array<variant>")).alias("item")).where(
        _json_type(F.col("item")) == "object")
    nested = [F.coalesce(_fields(F.try_variant_get("item", f"$.{name}", "variant"), f"{name}."), F.array().cast("array<struct<name:string,type:string>>"))
              for name in NESTED_OBJECTS]
    top = F.filter(_fields(F.col("item")), lambda f: ~f["name"].isin(list(NESTED_OBJECTS)))
    found = items.select("run_id", F.concat(top, *nested).alias("fields"))

    known = F.array(*[F.lit(name) for name in KNOWN_FIELDS])
    expected = F.create_map(*[F.lit(x) for pair in KNOWN_FIELDS.items() for x in pair])

    def shown(names: Column, drift: str) -> Column:
        return F.transform(names, lambda name: F.struct(name.alias("field"), F.lit(drift).alias("drift")))

    names = F.transform("fields", lambda f: f["name"])
    retyped = F.filter("fields", lambda f: (f["type"] != "null") & (f["type"] != expected[f["name"]]))
    drifts = F.concat(shown(F.array_except(names, known), "new"), shown(F.array_except(known, names), "missing"),
                      shown(F.transform(retyped, lambda f: f["name"]), "retyped"))
    # A row without a field counts the item itself.
    counted = found.select("run_id", F.explode(F.concat(drifts, F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit("").alias("drift"))))).alias("d"))
    counts = counted.groupBy("run_id", "d.field", "d.drift").agg(F.count("*").alias("n_items"))
    totals = counts.where("field is null").select("run_id", F.col("n_items").alias("run_items"))
    return counts.where("field is not null").join(totals, "run_id").select("run_id", "field", "drift", "n_items", "run_items")
