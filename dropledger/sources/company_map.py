"""The client map: which company owns which partner names, emails and domains.

Normalisation (one pass of built-in array functions, no explode):
entries without a companyId or without a key list are unusable; blank keys and
null list members are dropped; emails are lower-cased; domains lower-cased
with one leading '@' removed; a missing name falls back to the companyId.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropledger.functions.expr import FULL_ID_PATTERN


def _clean_list(c: str, transform=None):
    arr = F.coalesce(F.col(c), F.array().cast("array<string>"))
    arr = F.filter(arr, lambda x: x.isNotNull())
    if transform is not None:
        arr = F.transform(arr, transform)
    return arr


def load_company_map(raw: DataFrame) -> DataFrame:
    """Usable, normalised map entries (one row per entry)."""
    usable = raw.filter(F.col("companyId").isNotNull() & (F.col("companyId") != "") & F.col("sqlKey").isNotNull())
    return usable.select(
        F.col("map_ordinal").cast("int").alias("map_ordinal"),
        F.col("companyId"),
        F.when(F.col("name").isNull() | (F.col("name") == ""), F.col("companyId"))
        .otherwise(F.col("name"))
        .alias("name"),
        F.filter(F.col("sqlKey"), lambda k: k.isNotNull() & (k != "")).alias("sql_keys"),
        _clean_list("domains", lambda d: F.regexp_replace(F.lower(d), "^@", "")).alias("domains"),
        _clean_list("emails", lambda e: F.lower(e)).alias("emails"),
        F.col("companyId").rlike(FULL_ID_PATTERN).alias("full_id"),
    )


def company_keys(cmap: DataFrame) -> DataFrame:
    """(map_ordinal, companyId, partner) for every usable entry with keys.

    A company listing the same key twice yields it once; a key owned by two
    companies appears under both.
    """
    return (
        cmap.filter(F.size("sql_keys") > 0)
        .select("map_ordinal", "companyId", F.explode(F.array_distinct("sql_keys")).alias("partner"))
    )


#: Standard JSON only; Spark reads more by default.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
ENTRY_FIELDS = ("companyId", "name", "sqlKey", "domains", "emails")


def _readable(versions: DataFrame) -> DataFrame:
    """Adds the elements of each version's JSON array as texts, null if the text is null, broken or no array.

    Spark stops reading where a value ends, so the text is read twice as part of a larger value: whatever
    follows the array in it breaks one of the two."""
    in_list = F.from_json(F.concat(F.lit("["), "map_json", F.lit("]")), "array<array<string>>", STRICT)
    in_object = F.from_json(F.concat(F.lit('{"map":'), "map_json", F.lit("}")), "map array<string>", STRICT)["map"]
    return versions.withColumn("elements", F.when(F.size(in_list) == 1, in_object))


def load_json_map(versions: DataFrame) -> DataFrame:
    """The entries of client maps saved as JSON settings, from (version_id, map_json).

    A company's ``sqlKey`` is a single value or a list.  position counts all elements of the array from 0;
    elements without a companyId or sqlKey are left out.  Of a field named twice the last value counts.
    """
    fields = F.from_json("element", ", ".join(f"{name} variant" for name in ENTRY_FIELDS), STRICT)
    text = lambda name: F.try_variant_get(F.col("entry")[name], "$", "string")
    many = lambda name: F.try_variant_get(F.col("entry")[name], "$", "array<string>")
    entries = _readable(versions).select("version_id", F.posexplode("elements").alias("position", "element"))
    entries = entries.select("version_id", "position", fields.alias("entry")).select(
        "version_id", "position", text("companyId").alias("companyId"), text("name").alias("name"),
        F.coalesce(many("sqlKey"), F.array(text("sqlKey"))).alias("sqlKey"), text("sqlKey").alias("key_text"),
        many("domains").alias("domains"), many("emails").alias("emails"))
    return entries.where("companyId != '' and key_text != ''").select(
        "version_id", "position", "companyId",
        F.when(F.col("name") != "", F.col("name")).otherwise(F.col("companyId")).alias("name"),
        F.filter("sqlKey", lambda k: k != "").alias("sql_keys"),
        _clean_list("domains", lambda d: F.regexp_replace(F.lower(d), "^@", "")).alias("domains"),
        _clean_list("emails", F.lower).alias("emails"))


def unreadable_versions(versions: DataFrame) -> DataFrame:
    """The saved versions whose text holds no JSON array, with the text."""
    return _readable(versions).where("elements is null").select("version_id", "map_json")


COMPANY_MAP_LOAD_SQL = """
SELECT CAST(map_ordinal AS INTEGER) AS map_ordinal, companyId,
       CASE WHEN name IS NULL OR name = '' THEN companyId ELSE name END AS name,
       list_filter(sqlKey, lambda k: k IS NOT NULL AND k <> '') AS sql_keys,
       list_transform(list_filter(coalesce(domains, []), lambda d: d IS NOT NULL),
                      lambda d: regexp_replace(lower(d), '^@', '')) AS domains,
       list_transform(list_filter(coalesce(emails, []), lambda e: e IS NOT NULL), lambda e: lower(e)) AS emails,
       regexp_matches(companyId, '^[a-z0-9]{1,24}-[a-z0-9]{10,}$') AS full_id
FROM company_map
WHERE companyId IS NOT NULL AND companyId <> '' AND sqlKey IS NOT NULL
"""
