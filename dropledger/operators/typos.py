"""The partners that a name typed with one or two mistakes may mean.

Two mistakes touch at most two of a partner name's three parts, so one part appears unchanged in the typed
name, at most two characters from its place. Names meet on such a part, and only then is the number of
edits counted; no name is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EDITS = 2


def known_partners(orders: DataFrame) -> DataFrame:
    """(partner, partner_rows): partner names without regard to case and outer blanks."""
    name = F.trim(F.lower("PartnerName"))
    return orders.groupBy(name.alias("partner")).agg(F.count(F.lit(1)).alias("partner_rows")).where("partner != ''")


def _part(length, i):
    """Start (from 0) and size of a name's i-th of three parts."""
    start = F.floor(length * i / (EDITS + 1)).cast("int")
    return start, F.floor(length * (i + 1) / (EDITS + 1)).cast("int") - start


def typed_name_matches(typed: DataFrame, partners: DataFrame) -> DataFrame:
    """Every partner within two edits of each typed name.

    ``typed`` has a column of that name, ``partners`` comes from :func:`known_partners`. An edit inserts, deletes or
    replaces a character. ``nearest`` tells that no other partner has fewer edits. Equal typed names count once.
    """
    size, parts = F.length("partner"), range(EDITS + 1)
    index = partners.select("partner", size.alias("length"), F.inline(F.array(*[
        F.struct(F.lit(i).alias("part"), F.substring("partner", _part(size, i)[0] + 1, _part(size, i)[1]).alias("text")) for i in parts])))
    names = typed.select("typed").where("typed != ''").distinct()
    wanted = names.select("typed", F.explode(F.sequence(F.greatest(F.lit(1), F.length("typed") - EDITS), F.length("typed") + EDITS)).alias("length"))
    wanted = wanted.withColumn("part", F.explode(F.array(*map(F.lit, parts)))).withColumn("shift", F.explode(F.array(*map(F.lit, range(-EDITS, EDITS + 1)))))
    start, long = _part(F.col("length"), F.col("part"))
    at = start + F.col("shift")
    wanted = wanted.where((at >= 0) & (at + long <= F.length("typed"))).select("typed", "length", "part", F.substring("typed", at + 1, long).alias("text")).distinct()
    pairs = wanted.join(index, ["length", "part", "text"]).select("typed", "partner").distinct()
    edits = F.levenshtein("typed", "partner", EDITS)
    found = pairs.withColumn("edits", edits).where("edits >= 0").join(partners, "partner")
    least = F.min("edits").over(Window.partitionBy("typed"))
    return found.select("typed", "partner", "edits", "partner_rows", (F.col("edits") == least).alias("nearest"))
