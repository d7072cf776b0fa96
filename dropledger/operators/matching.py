"""Partner-name matching: which warehouse partner names probably belong to a
company in the client map.

A company's name is cut into words (stop words dropped); a word found at the
start of a word of the partner name counts fully, inside a word half; rare
words weigh more (weight = 1 / partners containing the word); the whole
squashed company name found at a word start is a certain match.

No company × partner product is formed.  Each partner's squashed name is
exploded into its 1- to 3-character grams with their offsets; each term
(a company word or a whole squashed name) joins the grams equal to its own
prefix — an equi-join against the small, broadcast term table — and is then
verified in place.  Only pairs that share at least one term are ever scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropledger.functions.expr import non_blank, squash

# Words that say nothing about which company a name belongs to.
STOP_WORDS = ("ltd", "limited", "the", "and", "plc", "llp", "inc", "co", "uk", "group", "company")

MIN_SCORE = 0.4
STRONG_SCORE = 0.75
TOP_CANDIDATES = 15
MAX_GRAM = 3


def partner_names(orders: DataFrame) -> DataFrame:
    """Distinct non-blank partner names with their row counts, squashed name
    and the offsets where each of their words starts in it."""
    counts = orders.filter(non_blank("PartnerName")).groupBy(F.col("PartnerName").alias("partner")).agg(
        F.count(F.lit(1)).alias("orders"))
    words = F.filter(F.split(F.lower("partner"), "[^a-z0-9]+"), lambda w: w != "")
    return counts.select(
        "partner",
        "orders",
        squash("partner").alias("sq"),
        F.transform(words, lambda w, i: F.aggregate(F.slice(words, 1, i), F.lit(0), lambda acc, x: acc + F.length(x)))
        .alias("starts"),
    )


def company_terms(cmap_raw: DataFrame) -> DataFrame:
    """(map_ordinal, companyId, kind, term): the name's words ('word'; the
    squashed name when no word qualifies) and the whole squashed name ('full')."""
    words = F.array_distinct(F.filter(
        F.split(F.lower("name"), "[^a-z0-9]+"),
        lambda w: (F.length(w) >= 2) & ~w.isin(list(STOP_WORDS)),
    ))
    sqn = squash("name")
    base = cmap_raw.select("map_ordinal", "companyId", sqn.alias("sqn"), words.alias("words"))
    word_terms = base.select(
        "map_ordinal", "companyId", F.lit("word").alias("kind"),
        F.explode(F.when(F.size("words") > 0, F.col("words")).otherwise(F.array("sqn"))).alias("term"),
    )
    full_terms = base.select("map_ordinal", "companyId", F.lit("full").alias("kind"), F.col("sqn").alias("term"))
    return word_terms.unionByName(full_terms).filter(F.length("term") > 0)


def term_hits(partners: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, partner, at_start) for every term found in a partner's squashed name."""
    n = F.length("sq")
    grams = partners.select(
        "partner", "sq", "starts",
        F.explode(F.when(n >= 1, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))).alias("o"),
    ).select(
        "partner", "sq", "starts", "o",
        F.explode(F.array(*[F.when(F.col("o") + k <= n, F.substring("sq", F.col("o") + 1, k))
                            for k in range(1, MAX_GRAM + 1)])).alias("gram"),
    ).filter(F.col("gram").isNotNull())
    distinct_terms = terms.select("term").distinct().withColumn(
        "gram", F.expr(f"substring(term, 1, least(length(term), {MAX_GRAM}))"))
    found = grams.join(distinct_terms, "gram").filter(
        F.substring("sq", F.col("o") + 1, F.length("term")) == F.col("term"))
    return found.groupBy("term", "partner").agg(F.max(F.array_contains("starts", F.col("o"))).alias("at_start"))


def match_partners(orders: DataFrame, cmap_raw: DataFrame) -> DataFrame:
    partners = partner_names(orders)
    terms = company_terms(cmap_raw)
    hits = term_hits(partners, terms)
    seen = hits.groupBy("term").agg(F.count(F.lit(1)).alias("seen"))

    words = terms.filter(F.col("kind") == "word").select("map_ordinal", "term").distinct().join(seen, "term")
    words = words.withColumn("weight", 1.0 / F.col("seen"))
    total_weight = words.groupBy("map_ordinal").agg(F.sum("weight").alias("total_weight"))
    weighted = (
        words.join(hits, "term")
        .groupBy("map_ordinal", "partner")
        .agg(F.sum(F.col("weight") * F.when(F.col("at_start"), F.lit(1.0)).otherwise(F.lit(0.5))).alias("num"))
    )
    full = (
        terms.filter(F.col("kind") == "full").select("map_ordinal", "term")
        .join(hits.filter("at_start"), "term")
        .select("map_ordinal", "partner", F.lit(True).alias("full_hit"))
        .distinct()
    )
    pairs = weighted.join(full, ["map_ordinal", "partner"], "full_outer").join(total_weight, "map_ordinal", "left")
    scored = pairs.select(
        "map_ordinal",
        "partner",
        F.when(F.col("full_hit"), F.lit(1.0))
        .otherwise(F.coalesce(F.try_divide(F.col("num"), F.col("total_weight")), F.lit(0.0)))
        .alias("score"),
    ).filter(F.col("score") >= MIN_SCORE)
    ids = cmap_raw.select("map_ordinal", "companyId")
    ranked = scored.join(partners.select("partner", "orders"), "partner").withColumn(
        "_r",
        F.row_number().over(
            Window.partitionBy("map_ordinal").orderBy(F.desc("score"), F.desc("orders"), F.asc("partner"))),
    )
    return ranked.filter(F.col("_r") <= TOP_CANDIDATES).join(ids, "map_ordinal", "left").select(
        F.col("map_ordinal").cast("int"), "companyId", "partner", "orders", "score",
        (F.col("score") >= STRONG_SCORE).alias("strong"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the same scoring by brute force over every pair.

_STOP = ", ".join(f"'{w}'" for w in STOP_WORDS)

PARTNER_NAME_MATCHING_SQL = f"""
WITH p AS (
  SELECT PartnerName AS partner, count(*) AS orders,
         regexp_replace(lower(PartnerName), '[^a-z0-9]', '', 'g') AS sq,
         list_filter(regexp_split_to_array(lower(PartnerName), '[^a-z0-9]+'), lambda w: w <> '') AS pw
  FROM wms_orders WHERE PartnerName IS NOT NULL AND PartnerName <> '' GROUP BY PartnerName
),
ps AS (
  SELECT *, list_transform(range(len(pw)),
            lambda i: CAST(coalesce(list_sum(list_transform(pw[1:i], lambda x: length(x))), 0) AS BIGINT)) AS starts
  FROM p
),
c AS (
  SELECT map_ordinal, companyId, regexp_replace(lower(name), '[^a-z0-9]', '', 'g') AS sqn,
         list_distinct(list_filter(regexp_split_to_array(lower(name), '[^a-z0-9]+'),
                                   lambda w: length(w) >= 2 AND w NOT IN ({_STOP}))) AS words
  FROM company_map
),
cw AS (
  SELECT DISTINCT map_ordinal, unnest(CASE WHEN len(words) > 0 THEN words ELSE [sqn] END) AS w FROM c
),
cw2 AS (SELECT * FROM cw WHERE length(w) > 0),
seen AS (SELECT w, count(*) AS seen FROM (SELECT DISTINCT w FROM cw2) t JOIN ps ON contains(ps.sq, t.w) GROUP BY w),
hit AS (
  SELECT cw2.map_ordinal, ps.partner, 1.0 / seen.seen AS weight,
         CASE WHEN list_bool_or(list_transform(ps.starts, lambda s: substr(ps.sq, s + 1, length(cw2.w)) = cw2.w))
              THEN 1.0 WHEN contains(ps.sq, cw2.w) THEN 0.5 ELSE 0.0 END AS h
  FROM cw2 JOIN seen USING (w) CROSS JOIN ps
),
sc AS (
  SELECT map_ordinal, partner, sum(weight * h) / sum(weight) AS s FROM hit GROUP BY 1, 2
),
full_hits AS (
  SELECT c.map_ordinal, ps.partner FROM c CROSS JOIN ps
  WHERE length(c.sqn) > 0
    AND list_bool_or(list_transform(ps.starts, lambda s: substr(ps.sq, s + 1, length(c.sqn)) = c.sqn))
),
allp AS (
  SELECT c.map_ordinal, ps.partner, ps.orders,
         CASE WHEN f.partner IS NOT NULL THEN 1.0 ELSE coalesce(sc.s, 0.0) END AS score
  FROM c CROSS JOIN ps
  LEFT JOIN full_hits f ON f.map_ordinal = c.map_ordinal AND f.partner = ps.partner
  LEFT JOIN sc ON sc.map_ordinal = c.map_ordinal AND sc.partner = ps.partner
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY map_ordinal ORDER BY score DESC, orders DESC, partner) AS rn
  FROM allp WHERE score >= {MIN_SCORE}
)
SELECT CAST(r.map_ordinal AS INTEGER) AS map_ordinal, c.companyId, r.partner, r.orders, CAST(r.score AS DOUBLE) AS score,
       r.score >= {STRONG_SCORE} AS strong
FROM r JOIN c USING (map_ordinal) WHERE rn <= {TOP_CANDIDATES}
"""
