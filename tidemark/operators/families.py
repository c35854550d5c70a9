"""Registrations followed across renumbering: a drug keeps its family when its number changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.records import KEY
from tidemark.workspace import shared_root

FORMER, ISSUED = "soDangKyCu", "ngayCapSoDangKy"

REGISTRATION_FAMILIES_SQL = f"""WITH RECURSIVE numbers AS (
  SELECT "{KEY}" AS number, max("{ISSUED}") AS issued FROM registrations WHERE "{KEY}" IS NOT NULL GROUP BY 1),
links AS (
  SELECT "{KEY}" AS a, "{FORMER}" AS b FROM registrations WHERE "{KEY}" IS NOT NULL AND "{FORMER}" <> ''
  UNION SELECT "{FORMER}", "{KEY}" FROM registrations WHERE "{KEY}" IS NOT NULL AND "{FORMER}" <> ''),
reached(a, b) AS (
  SELECT number, number FROM numbers UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
named AS (SELECT a AS number, min(b) AS family_id FROM reached GROUP BY a)
SELECT number AS "{KEY}", family_id, count(*) OVER (PARTITION BY family_id) AS n_registrations,
  first_value(number) OVER (PARTITION BY family_id ORDER BY issued DESC NULLS LAST, number DESC) AS latest_number
FROM named JOIN numbers USING (number)"""


def smallest_linked(links: DataFrame) -> DataFrame:
    """``id`` and ``smallest``, the smallest value that links lead to, for every value in ``links`` (a, b).

    Each step hangs all neighbours of a value on the smallest of them, first the larger ones and then the
    rest, so long chains shorten quickly.  Steps only aggregate and join, and each is checkpointed.
    """
    shared_root(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        others = larger.join(lowest, "a").where("b <> low").select("b", "low").toDF("a", "b")
        edges = others.unionAll(lowest.toDF("a", "b")).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.unionAll(edges.select("b", "b").distinct()).toDF("id", "smallest")
        before = now


def registration_families(main: DataFrame) -> DataFrame:
    """Per registration number its family, the family's size and the number that it was issued last.

    A registration is linked with its former number, whether or not ``main`` holds that one; NULL
    and '' mean none.  ``family_id`` is the smallest number reached.  A NULL issue date counts as the
    earliest and the greatest number decides ties.  Repeated numbers count once, with all their
    links and their latest date; rows without a number are left out.
    """
    rows = main.where(F.col(KEY).isNotNull())
    numbers = rows.groupBy(KEY).agg(F.max(ISSUED).alias("issued"))
    linked = smallest_linked(rows.where(F.col(FORMER) != "").select(F.col(KEY).alias("a"), F.col(FORMER).alias("b")))
    named = numbers.join(linked, numbers[KEY] == linked["id"], "left").select(KEY, "issued", F.coalesce("smallest", KEY).alias("family_id"))
    families = named.groupBy("family_id").agg(F.count("*").alias("n_registrations"), F.max(F.struct("issued", KEY))[KEY].alias("latest_number"))
    return named.join(families, "family_id").select(KEY, "family_id", "n_registrations", "latest_number")
