"""Tenancy: who owns which partner names, and which company a signed-in user
may see.

Everything is a join against the exploded client map.  The map is a small
dimension (one entry per client company), which Spark broadcasts by its measured
bytes; users and partner names are the growing sides and are never collected.  Precedence ("first entry in map order wins", "group before
email before domain") is a ``min`` over ``(level, map_ordinal)`` per user, one
shuffle by user id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropledger.functions.expr import FULL_ID_PATTERN, id_created_on, non_blank, squash
from dropledger.sources.company_map import COMPANY_MAP_LOAD_SQL, company_keys

STAFF_GROUP = "hub-staff"
STAFF_DOMAIN = "hub-delivery.example"
GROUP_PREFIX = "company_"

LEVEL_GROUP, LEVEL_EMAIL, LEVEL_DOMAIN = 1, 2, 3


def usable_entries(cmap: DataFrame) -> DataFrame:
    """Loaded map entries that own at least one partner key."""
    return cmap.filter(F.size("sql_keys") > 0)


def ownership_conflicts(cmap: DataFrame) -> DataFrame:
    keys = company_keys(cmap).select("companyId", "partner").distinct()
    return (
        keys.groupBy("partner")
        .agg(F.count(F.lit(1)).alias("n_companies"), F.array_sort(F.collect_list("companyId")).alias("company_ids"))
        .filter(F.col("n_companies") >= 2)
    )


def _listed(cmap: DataFrame, column: str, kind: str) -> DataFrame:
    exploded = cmap.select("map_ordinal", "companyId", F.explode(F.array_distinct(column)).alias("value"))
    grouped = exploded.groupBy("value").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_list(F.struct("map_ordinal", "companyId"))).alias("_entries"),
    )
    return grouped.filter(F.col("n") >= 2).select(
        F.lit(kind).alias("kind"),
        "value",
        F.transform("_entries", lambda e: e["companyId"]).alias("company_ids"),
        F.col("_entries")[0]["companyId"].alias("winner"),
    )


def map_audit(cmap: DataFrame) -> DataFrame:
    """Emails and domains listed under two entries, and entries nobody can reach."""
    unreachable = cmap.filter((F.size("emails") == 0) & (F.size("domains") == 0)).select(
        F.lit("unreachable").alias("kind"),
        F.col("companyId").alias("value"),
        F.array("companyId").alias("company_ids"),
        F.lit(None).cast("string").alias("winner"),
    )
    return _listed(cmap, "emails", "email").unionByName(_listed(cmap, "domains", "domain")).unionByName(unreachable)


def staff_name_lookup(cmap: DataFrame) -> DataFrame:
    return (
        cmap.groupBy(squash("name").alias("name_key"))
        .agg(
            F.array_sort(F.collect_list(F.struct("map_ordinal", "companyId"))).alias("_entries"),
            F.count(F.lit(1)).alias("entries"),
        )
        .select(
            "name_key",
            F.col("_entries")[0]["companyId"].alias("resolved"),
            "entries",
            F.transform("_entries", lambda e: e["companyId"]).alias("company_ids"),
            (F.col("entries") > 1).alias("ambiguous"),
        )
    )


def unmapped_partners(orders: DataFrame, cmap: DataFrame) -> DataFrame:
    """Partner names no company owns exactly, with a near owner up to case/blanks."""
    partners = (
        orders.filter(non_blank("PartnerName"))
        .groupBy(F.col("PartnerName").alias("partner"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    owned = cmap.select("map_ordinal", "companyId", F.explode("sql_keys").alias("key"))
    exact = owned.select(F.col("key").alias("partner")).distinct()
    loose_keys = owned.select(F.lower(F.trim("key")).alias("loose"), "map_ordinal", "companyId")
    loose = loose_keys.groupBy("loose").agg(F.min_by("companyId", "map_ordinal").alias("near_owner"))
    unowned = partners.join(exact, "partner", "left_anti")
    return unowned.join(
        loose, F.lower(F.trim(unowned["partner"])) == loose["loose"], "left"
    ).select("partner", "orders", "near_owner")


def company_directory(cmap: DataFrame) -> DataFrame:
    """Every loaded map entry with what it owns and the day its portal id was made."""
    return cmap.select(
        "map_ordinal",
        "companyId",
        "name",
        "full_id",
        id_created_on("companyId").alias("created_on"),
        F.size("sql_keys").alias("n_keys"),
        F.size("domains").alias("n_domains"),
        F.size("emails").alias("n_emails"),
    )


def resolve_staff_requests(requests: DataFrame, cmap: DataFrame) -> DataFrame:
    """Which entry a staff request names: (request_id, asked_id, asked_name) ->
    (request_id, companyId, matched_by).

    In order: the first entry whose companyId equals the asked id; else the
    first whose squashed name equals the squashed asked name, refused when the
    asked id and the entry's id are both full portal ids (a same-name copy must
    not hand over another entry's figures); else the first whose squashed
    companyId equals the squashed asked name.  Three equi-joins against the
    broadcast map, then the lowest (level, map_ordinal) per request.
    """
    entries = usable_entries(cmap)
    ids = entries.select("map_ordinal", "companyId", "full_id")
    req = requests.select(
        "request_id",
        F.coalesce(F.col("asked_id"), F.lit("")).alias("asked_id"),
        F.col("asked_name"),
    )
    by_id = req.join(ids.select(F.col("companyId").alias("asked_id"), "map_ordinal"), "asked_id").select(
        "request_id", F.lit(1).alias("level"), "map_ordinal")
    names = entries.select("map_ordinal", "full_id", squash("name").alias("name_key"))
    asked_full = F.col("asked_id").rlike(FULL_ID_PATTERN)
    by_name = (
        req.filter(F.col("asked_name").isNotNull())
        .withColumn("name_key", squash("asked_name"))
        .join(names, "name_key")
        .filter(~(asked_full & F.col("full_id")))
        .select("request_id", F.lit(2).alias("level"), "map_ordinal")
    )
    id_keys = entries.select("map_ordinal", squash("companyId").alias("name_key"))
    by_id_key = (
        req.filter(F.col("asked_name").isNotNull())
        .withColumn("name_key", squash("asked_name"))
        .join(id_keys, "name_key")
        .select("request_id", F.lit(3).alias("level"), "map_ordinal")
    )
    best = (
        by_id.unionByName(by_name).unionByName(by_id_key)
        .groupBy("request_id")
        .agg(F.min(F.struct("level", "map_ordinal")).alias("b"))
        .select("request_id", F.col("b.level").alias("level"), F.col("b.map_ordinal").alias("map_ordinal"))
    )
    out = requests.select("request_id").join(best, "request_id", "left").join(
        ids.select("map_ordinal", "companyId"), "map_ordinal", "left")
    return out.select(
        "request_id",
        "companyId",
        F.when(F.col("level") == 1, F.lit("id")).when(F.col("level") == 2, F.lit("name"))
        .when(F.col("level") == 3, F.lit("id_text")).otherwise(F.lit("none")).alias("matched_by"),
    )


# -- entitlements ---------------------------------------------------------------

def _normalised_identities(identities: DataFrame) -> DataFrame:
    email = F.lower(F.trim("email"))
    groups = F.coalesce(F.filter("groups", lambda g: g.isNotNull()), F.array().cast("array<string>"))
    return identities.select(
        "user_id",
        email.alias("email"),
        F.when(email.contains("@"), F.substring_index(email, "@", -1)).otherwise(F.lit("")).alias("domain"),
        groups.alias("groups"),
    )


def _group_keys(cmap: DataFrame) -> DataFrame:
    """(key kind, key) an entry answers to in a group id: its full companyId,
    and for short handles also squash(companyId) and squash(name) cut to 24,
    compared with the text before the first '-' of the group id."""
    by_id = cmap.select("map_ordinal", "companyId", F.lit("id").alias("kind"), F.col("companyId").alias("key"))
    short = cmap.filter(~F.col("companyId").rlike(FULL_ID_PATTERN))
    by_slug = short.select(
        "map_ordinal",
        "companyId",
        F.lit("slug").alias("kind"),
        F.explode(F.array_distinct(F.array(F.substring(squash("companyId"), 1, 24), F.substring(squash("name"), 1, 24)))).alias("key"),
    )
    return by_id.unionByName(by_slug)


def resolve_entitlements(identities: DataFrame, cmap: DataFrame) -> DataFrame:
    """(user_id, email, companyId, matched_by, map_ordinal) for every identity."""
    entries = usable_entries(cmap)
    users = _normalised_identities(identities)
    staff = F.array_contains("groups", STAFF_GROUP) | (F.col("domain") == STAFF_DOMAIN)

    group_ids = users.filter(~staff).select(
        "user_id",
        F.explode(
            F.filter(
                F.transform(F.filter("groups", lambda g: g.startswith(GROUP_PREFIX)),
                            lambda g: F.substr(g, F.lit(len(GROUP_PREFIX) + 1))),
                lambda g: g != "",
            )
        ).alias("gid"),
    ).withColumn("slug", F.substring_index("gid", "-", 1))
    # Two equi-joins (full id, then slug) rather than one join on an OR, which
    # would become a nested loop over users and entries.
    gk = _group_keys(entries)
    by_id = gk.filter(F.col("kind") == "id").select(F.col("key").alias("gid"), "map_ordinal")
    by_slug = gk.filter(F.col("kind") == "slug").select(F.col("key").alias("slug"), "map_ordinal")
    by_group = (
        group_ids.join(by_id, "gid").select("user_id", "map_ordinal")
        .unionByName(group_ids.join(by_slug, "slug").select("user_id", "map_ordinal"))
        .select("user_id", F.lit(LEVEL_GROUP).alias("level"), "map_ordinal")
    )

    emails = entries.select("map_ordinal", F.explode(F.array_distinct("emails")).alias("email"))
    by_email = users.filter(~staff).join(emails, "email").select(
        "user_id", F.lit(LEVEL_EMAIL).alias("level"), "map_ordinal"
    )
    domains = entries.select("map_ordinal", F.explode(F.array_distinct("domains")).alias("domain"))
    by_domain = users.filter(~staff).join(domains, "domain").select(
        "user_id", F.lit(LEVEL_DOMAIN).alias("level"), "map_ordinal"
    )
    best = (
        by_group.unionByName(by_email)
        .unionByName(by_domain)
        .groupBy("user_id")
        .agg(F.min(F.struct("level", "map_ordinal")).alias("best"))
        .select("user_id", F.col("best.level").alias("level"), F.col("best.map_ordinal").alias("map_ordinal"))
    )
    ids = entries.select("map_ordinal", "companyId")
    out = users.join(best, "user_id", "left").join(ids, "map_ordinal", "left")
    matched_by = (
        F.when(staff, F.lit("staff"))
        .when(F.col("level") == LEVEL_GROUP, F.lit("group"))
        .when(F.col("level") == LEVEL_EMAIL, F.lit("email"))
        .when(F.col("level") == LEVEL_DOMAIN, F.lit("domain"))
        .otherwise(F.lit("none"))
    )
    return out.select(
        "user_id",
        "email",
        F.when(staff, F.lit(None).cast("string")).otherwise(F.col("companyId")).alias("companyId"),
        matched_by.alias("matched_by"),
        F.when(staff, F.lit(None).cast("int")).otherwise(F.col("map_ordinal")).alias("map_ordinal"),
    )


def entitlements(identities: DataFrame, cmap: DataFrame) -> DataFrame:
    return resolve_entitlements(identities, cmap).drop("map_ordinal")


def resolve_dashboard_requests(requests: DataFrame, identities: DataFrame, cmap: DataFrame) -> DataFrame:
    """Whose figures each dashboard request may show: (request_id, user_id, resolved, outcome).

    Clients get their own company whatever they ask for ('own'), or nothing ('refused'), as do unknown
    users. Staff get the company they name: found by 'id', 'name' or 'name_as_id', or 'not_found';
    'choose' if they name none.
    """
    users = resolve_entitlements(identities, cmap).select(
        "user_id", F.col("companyId").alias("own"), (F.col("matched_by") == "staff").alias("staff"))
    asked = requests.select("request_id", "user_id", F.nullif("companyId", F.lit("")).alias("asked_id"),
                            F.nullif("companyName", F.lit("")).alias("asked_name"))
    named = asked.where("asked_id is not null or asked_name is not null")
    found = resolve_staff_requests(named, cmap).withColumnRenamed("companyId", "found")
    staff_outcome = F.when(F.col("matched_by").isNull(), "choose").when(F.col("matched_by") == "none", "not_found").when(
        F.col("matched_by") == "id_text", "name_as_id").otherwise(F.col("matched_by"))
    return asked.join(users, "user_id", "left").join(found, "request_id", "left").select(
        "request_id", "user_id",
        F.when(F.col("staff"), F.col("found")).otherwise(F.col("own")).alias("resolved"),
        F.when(F.col("staff"), staff_outcome).when(F.col("own").isNotNull(), "own").otherwise("refused").alias("outcome"),
    )


# -- isolation proof --------------------------------------------------------------

TWIN_SUFFIX = "-zzzzzzzzzzzz"
OWN_PROBE_EMAIL = "probe@none.invalid"
STRANGER_EMAIL = "probe@mailbox.example"


def isolation_probes(cmap: DataFrame) -> DataFrame:
    """Made-up identities that test the resolver: each entry's own group id,
    a same-slug twin id for full ids, and one stranger."""
    entries = usable_entries(cmap)
    own = entries.select(
        F.lit("own_id").alias("probe"), "map_ordinal", "companyId",
        F.lit(OWN_PROBE_EMAIL).alias("email"), F.array(F.concat(F.lit(GROUP_PREFIX), "companyId")).alias("groups"),
    )
    twin = entries.filter(F.col("full_id")).select(
        F.lit("twin_id").alias("probe"), "map_ordinal", "companyId", F.lit(OWN_PROBE_EMAIL).alias("email"),
        F.array(F.concat(F.lit(GROUP_PREFIX), F.substring_index("companyId", "-", 1), F.lit(TWIN_SUFFIX))).alias(
            "groups"),
    )
    stranger = cmap.sparkSession.range(1).select(
        F.lit("stranger").alias("probe"), F.lit(None).cast("int").alias("map_ordinal"),
        F.lit(None).cast("string").alias("companyId"), F.lit(STRANGER_EMAIL).alias("email"),
        F.array().cast("array<string>").alias("groups"),
    )
    probes = own.unionByName(twin).unionByName(stranger)
    return probes.withColumn("user_id", F.xxhash64("probe", "map_ordinal"))


def isolation_violations(cmap: DataFrame) -> DataFrame:
    probes = isolation_probes(cmap)
    resolved = resolve_entitlements(probes.select("user_id", "email", "groups"), cmap).select(
        "user_id", F.col("companyId").alias("resolved"), F.col("map_ordinal").alias("resolved_ordinal")
    )
    first_with_id = usable_entries(cmap).groupBy("companyId").agg(F.min("map_ordinal").alias("owner_ordinal"))
    checked = probes.join(resolved, "user_id").join(first_with_id, "companyId", "left")
    bad = (
        ((F.col("probe") == "own_id") & ~F.col("resolved_ordinal").eqNullSafe(F.col("owner_ordinal")))
        | ((F.col("probe") == "twin_id") & F.col("resolved_ordinal").eqNullSafe(F.col("map_ordinal")))
        | ((F.col("probe") == "stranger") & F.col("resolved").isNotNull())
    )
    return checked.filter(bad).select("probe", "companyId", "resolved")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the loaded map.

_CMAP = "WITH cm AS (" + COMPANY_MAP_LOAD_SQL + ")"

OWNERSHIP_CONFLICTS_SQL = _CMAP + """
, k AS (SELECT DISTINCT companyId, unnest(sql_keys) AS partner FROM cm WHERE len(sql_keys) > 0)
SELECT partner, count(*) AS n_companies, list_sort(list(companyId)) AS company_ids
FROM k GROUP BY partner HAVING count(*) >= 2
"""

MAP_AUDIT_SQL = _CMAP + """
, e AS (SELECT DISTINCT map_ordinal, companyId, unnest(emails) AS value FROM cm),
d AS (SELECT DISTINCT map_ordinal, companyId, unnest(domains) AS value FROM cm)
SELECT 'email' AS kind, value, list(companyId ORDER BY map_ordinal) AS company_ids, arg_min(companyId, map_ordinal) AS winner
FROM e GROUP BY value HAVING count(*) >= 2
UNION ALL
SELECT 'domain', value, list(companyId ORDER BY map_ordinal), arg_min(companyId, map_ordinal)
FROM d GROUP BY value HAVING count(*) >= 2
UNION ALL
SELECT 'unreachable', companyId, [companyId], NULL FROM cm WHERE len(emails) = 0 AND len(domains) = 0
"""

COMPANY_DIRECTORY_SQL = _CMAP + """
SELECT map_ordinal, companyId, name, full_id,
       CASE WHEN strpos(companyId, '-') > 0 THEN (
         SELECT CASE WHEN t >= TIMESTAMP '2020-01-01' AND t <= now()::TIMESTAMP + INTERVAL 1 DAY THEN CAST(t AS DATE) END
         FROM (SELECT make_timestamp(1000 * list_reduce(
                 list_transform(string_split(substr(split_part(companyId, '-', -1), 1, 8), ''),
                                lambda ch: CAST(CASE WHEN ch BETWEEN '0' AND '9' THEN ascii(ch) - 48
                                                     ELSE ascii(ch) - 87 END AS BIGINT)),
                 lambda acc, d: acc * 36 + d)) AS t)
       ) END AS created_on,
       len(sql_keys) AS n_keys, len(domains) AS n_domains, len(emails) AS n_emails
FROM cm
"""

STAFF_NAME_LOOKUP_SQL = _CMAP + """
SELECT regexp_replace(lower(name), '[^a-z0-9]', '', 'g') AS name_key, arg_min(companyId, map_ordinal) AS resolved,
       count(*) AS entries, list(companyId ORDER BY map_ordinal) AS company_ids, count(*) > 1 AS ambiguous
FROM cm GROUP BY 1
"""

UNMAPPED_PARTNERS_SQL = _CMAP + """
, owned AS (SELECT map_ordinal, companyId, unnest(sql_keys) AS k FROM cm),
p AS (SELECT PartnerName AS partner, count(*) AS orders FROM wms_orders
      WHERE PartnerName IS NOT NULL AND PartnerName <> '' GROUP BY 1)
SELECT partner, orders,
       (SELECT arg_min(companyId, map_ordinal) FROM owned
        WHERE lower(trim(owned.k)) = lower(trim(p.partner))) AS near_owner
FROM p WHERE partner NOT IN (SELECT k FROM owned)
"""

ENTITLEMENTS_SQL = _CMAP + """
, u AS (
  SELECT user_id, lower(trim(email)) AS email,
         CASE WHEN contains(email, '@') THEN string_split(lower(trim(email)), '@')[-1] ELSE '' END AS domain,
         list_filter(coalesce(groups, []), lambda g: g IS NOT NULL) AS groups
  FROM identities
),
ent AS (SELECT * FROM cm WHERE len(sql_keys) > 0),
gids AS (
  SELECT user_id, gid, split_part(gid, '-', 1) AS slug
  FROM (SELECT user_id, unnest(list_transform(list_filter(groups, lambda g: starts_with(g, 'company_')),
                                              lambda g: substr(g, 9))) AS gid FROM u)
  WHERE gid <> ''
),
cand AS (
  SELECT g.user_id, 1 AS level, e.map_ordinal FROM gids g JOIN ent e
    ON g.gid = e.companyId
    OR (NOT regexp_matches(e.companyId, '^[a-z0-9]{1,24}-[a-z0-9]{10,}$')
        AND (g.slug = substr(regexp_replace(lower(e.companyId), '[^a-z0-9]', '', 'g'), 1, 24)
             OR g.slug = substr(regexp_replace(lower(e.name), '[^a-z0-9]', '', 'g'), 1, 24)))
  UNION ALL
  SELECT u.user_id, 2, e.map_ordinal FROM u JOIN ent e ON list_contains(e.emails, u.email)
  UNION ALL
  SELECT u.user_id, 3, e.map_ordinal FROM u JOIN ent e ON list_contains(e.domains, u.domain)
),
best AS (SELECT user_id, arg_min(level, level * 1000000 + map_ordinal) AS level,
                arg_min(map_ordinal, level * 1000000 + map_ordinal) AS map_ordinal FROM cand GROUP BY user_id)
SELECT u.user_id, u.email,
       CASE WHEN list_contains(u.groups, 'hub-staff') OR u.domain = 'hub-delivery.example' THEN NULL
            ELSE e.companyId END AS companyId,
       CASE WHEN list_contains(u.groups, 'hub-staff') OR u.domain = 'hub-delivery.example' THEN 'staff'
            WHEN b.level = 1 THEN 'group' WHEN b.level = 2 THEN 'email' WHEN b.level = 3 THEN 'domain'
            ELSE 'none' END AS matched_by
FROM u LEFT JOIN best b ON b.user_id = u.user_id LEFT JOIN ent e ON e.map_ordinal = b.map_ordinal
"""

DASHBOARD_REQUESTS_SQL = """
WITH who AS (""" + ENTITLEMENTS_SQL + """),
ent AS (SELECT *, regexp_replace(lower(companyId), '[^a-z0-9]', '', 'g') AS id_key,
               regexp_replace(lower(name), '[^a-z0-9]', '', 'g') AS name_key
        FROM (""" + COMPANY_MAP_LOAD_SQL + """) WHERE len(sql_keys) > 0),
r AS (SELECT request_id, user_id, coalesce(companyId, '') AS cid, coalesce(companyName, '') AS cname,
             regexp_replace(lower(companyName), '[^a-z0-9]', '', 'g') AS asked FROM dashboard_requests),
hit AS (
  SELECT request_id, 1 AS level, map_ordinal, companyId FROM r JOIN ent ON companyId = cid
  UNION ALL
  SELECT request_id, 2, map_ordinal, companyId FROM r JOIN ent ON name_key = asked
  WHERE cname <> '' AND NOT (full_id AND regexp_matches(cid, '^[a-z0-9]{1,24}-[a-z0-9]{10,}$'))
  UNION ALL
  SELECT request_id, 3, map_ordinal, companyId FROM r JOIN ent ON id_key = asked WHERE cname <> ''
),
best AS (SELECT DISTINCT ON (request_id) * FROM hit ORDER BY request_id, level, map_ordinal)
SELECT r.request_id, r.user_id, CASE WHEN matched_by = 'staff' THEN best.companyId ELSE who.companyId END AS resolved,
       CASE WHEN matched_by = 'staff' AND cid = '' AND cname = '' THEN 'choose'
            WHEN matched_by = 'staff' THEN coalesce(['id', 'name', 'name_as_id'][level], 'not_found')
            WHEN who.companyId IS NULL THEN 'refused' ELSE 'own' END AS outcome
FROM r LEFT JOIN who ON who.user_id = r.user_id LEFT JOIN best ON best.request_id = r.request_id
"""
