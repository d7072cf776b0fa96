"""What the saved versions of the client map allowed over time, and which companies they mixed up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropledger.functions.ranking import global_order
from dropledger.session import work_root
from dropledger.sources.company_map import load_json_map


def partner_access_history(versions: DataFrame, orders: DataFrame) -> DataFrame:
    """When each company could see each partner's orders, and how many order rows that exposed.

    A row is an unbroken run of saved maps that list the partner under the company; it ends when the
    next version is saved, and is open (``until_time`` is null) while the newest one still lists it. A map
    that can't be read gives nobody access and so ends every run. Where a version has several entries of
    one company, the first counts. Partner names are compared exactly.
    """
    numbered = global_order(versions.select("version_id", "saved_at"), [F.col("saved_at"), F.col("version_id")], rank_name="n")
    following = numbered.select((F.col("n") - 1).alias("n"), F.col("saved_at").alias("until_time"))
    numbered = numbered.join(following, "n", "left")
    entries = load_json_map(versions).groupBy("version_id", "companyId").agg(F.min_by("sql_keys", "position").alias("keys"))
    listed = entries.select("version_id", "companyId", F.explode(F.array_distinct("keys")).alias("partner")).join(numbered, "version_id")

    # within a run the version's number and the row's number grow alike
    own = Window.partitionBy("companyId", "partner").orderBy("n")
    runs = listed.withColumn("run", F.col("n") - F.row_number().over(own)).groupBy("companyId", "partner", "run").agg(
        F.min_by(F.struct("version_id", "saved_at"), "n").alias("first"), F.max_by(F.struct("version_id", "until_time"), "n").alias("last"))
    exposed = orders.groupBy(F.col("PartnerName").alias("partner")).agg(F.count(F.lit(1)).alias("order_rows"))
    return runs.join(exposed, "partner", "left").select(
        "companyId", "partner", F.col("first.version_id").alias("from_version"), F.col("last.version_id").alias("to_version"),
        F.col("first.saved_at").alias("from_time"), F.col("last.until_time").alias("until_time"), F.coalesce("order_rows", F.lit(0)).alias("order_rows"))


def company_link_groups(versions: DataFrame) -> DataFrame:
    """The companies ever joined by a partner name, email or domain that two of them listed in one saved map.

    One row per company: its group's first id, the group's size, the number of companies it is linked to directly, and
    the fewest links between it and the group's first. Each round carries the first id one link further, so there are
    as many rounds as the longest such way has links.
    """
    spark = versions.sparkSession
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(work_root(spark))
    listed = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("members")) for kind in ("sql_keys", "emails", "domains")])
    entries = load_json_map(versions).select("version_id", "companyId", F.inline(listed)).checkpoint()
    companies = entries.select("companyId").distinct()
    shared = entries.select("version_id", "kind", "companyId", F.explode("members").alias("member")).where("member != ''")
    sets = shared.groupBy("version_id", "kind", "member").agg(F.array_sort(F.collect_set("companyId")).alias("ids")).where(F.size("ids") > 1).select("ids").distinct()
    links = sets.select(F.explode("ids").alias("companyId"), "ids").select("companyId", F.explode("ids").alias("other")).where("companyId != other").distinct().checkpoint()

    at = companies.select("companyId", F.struct(F.col("companyId").alias("group_id"), F.lit(0).cast("long").alias("distance")).alias("at")).checkpoint()
    while True:
        further = links.join(at.withColumnRenamed("companyId", "other"), "other").groupBy("companyId").agg(
            F.min(F.struct(F.col("at.group_id").alias("group_id"), (F.col("at.distance") + 1).alias("distance"))).alias("next"))
        after = at.join(further, "companyId", "left").select("companyId", F.least("at", "next").alias("at"), (F.col("next") < F.col("at")).alias("moved")).checkpoint()
        at = after.drop("moved")
        if after.where("moved").isEmpty():
            break
    found = at.select("companyId", "at.*")
    sizes = found.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    direct = links.groupBy("companyId").agg(F.count(F.lit(1)).alias("direct_links"))
    return found.join(sizes, "group_id").join(direct, "companyId", "left").select(
        "companyId", "group_id", "group_size", F.coalesce("direct_links", F.lit(0)).alias("direct_links"), "distance")
