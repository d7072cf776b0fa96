"""Standard runs: each function takes a SparkSession and a folder of extract
tables, builds the default request (:mod:`dropledger.plans.scope`) and returns
the report as a DataFrame.  These are what a scheduler or notebook calls.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropledger.operators import (
    combinations,
    definitions,
    filter_store,
    histories,
    legacy,
    map_history,
    matching,
    overview,
    partners,
    profile,
    quality,
    reconcile,
    reports,
    restated,
    rollups,
    summaries,
    tenancy,
)
from dropledger.plans import changes, dashboards, jobs
from dropledger.plans.scope import DEFAULT_TYPES, default_scope
from dropledger.session import new_run_folder
from dropledger.sources import tables
from dropledger.sources.company_map import load_company_map, load_json_map, unreadable_versions
from dropledger.sources.resolver import conform_orders, project_orders, resolution_report, unavailable_fields
from dropledger.streaming import rollups as stream_rollups
from dropledger.streaming.sources import table_stream


def _orders(spark, base) -> DataFrame:
    return tables.read_table(spark, base, tables.ORDERS)


def _stops(spark, base) -> DataFrame:
    return tables.read_table(spark, base, tables.STOPS)


def _filter(spark, base):
    return default_scope(spark, base).order_filter()


def order_rollup(spark: SparkSession, base: str) -> DataFrame:
    return rollups.order_rollup(_orders(spark, base), _filter(spark, base))


def attempt_rollup(spark: SparkSession, base: str) -> DataFrame:
    return rollups.attempt_rollup(_orders(spark, base), _stops(spark, base), _filter(spark, base))


def per_order_rollup(spark: SparkSession, base: str) -> DataFrame:
    return rollups.per_order_rollup(_orders(spark, base), _stops(spark, base), _filter(spark, base))


def order_totals(spark: SparkSession, base: str) -> DataFrame:
    return reports.order_totals(_orders(spark, base), _filter(spark, base))


def attempt_totals(spark: SparkSession, base: str) -> DataFrame:
    return reports.attempt_totals(_orders(spark, base), _stops(spark, base), _filter(spark, base))


def orders_without_stops(spark: SparkSession, base: str) -> DataFrame:
    return reports.orders_without_stops(_orders(spark, base), _stops(spark, base), _filter(spark, base))


def orders_by_month(spark: SparkSession, base: str) -> DataFrame:
    return reports.orders_by_month(_orders(spark, base), _filter(spark, base))


def attempts_by_month(spark: SparkSession, base: str) -> DataFrame:
    return reports.attempts_by_month(_orders(spark, base), _stops(spark, base), _filter(spark, base))


def orders_by_week(spark: SparkSession, base: str) -> DataFrame:
    return reports.orders_by_week(_orders(spark, base), _filter(spark, base))


def orders_by_partner(spark: SparkSession, base: str) -> DataFrame:
    return reports.orders_by_partner(_orders(spark, base), _filter(spark, base))


def orders_month_any_year(spark: SparkSession, base: str) -> DataFrame:
    flt = default_scope(spark, base).month_filter()
    return reports.orders_month_any_year(_orders(spark, base), flt)


def facets(spark: SparkSession, base: str) -> DataFrame:
    return reports.facets(_orders(spark, base), _filter(spark, base))


def partner_listing(spark: SparkSession, base: str) -> DataFrame:
    return reports.partner_listing(_orders(spark, base))


def delivery_order_counts(spark: SparkSession, base: str) -> DataFrame:
    return reports.delivery_order_counts(_orders(spark, base), _filter(spark, base))


def first_time_attempt_rule(spark: SparkSession, base: str) -> DataFrame:
    return reports.first_time_attempt_rule(_orders(spark, base), _stops(spark, base), _filter(spark, base))


def duration_days(spark: SparkSession, base: str) -> DataFrame:
    return reports.duration_days(_orders(spark, base), _filter(spark, base))


def lead_time_text(spark: SparkSession, base: str) -> DataFrame:
    return reports.lead_time_text(_orders(spark, base), _filter(spark, base))


def duration_unit_diagnosis(spark: SparkSession, base: str) -> DataFrame:
    return reports.duration_unit_diagnosis(_orders(spark, base), _filter(spark, base))


def weighted_average_recombination(spark: SparkSession, base: str) -> DataFrame:
    return reports.weighted_average_recombination(_orders(spark, base), _filter(spark, base))


def _dashboard(spark, base) -> dict[str, DataFrame]:
    return overview.dashboard_parts(_orders(spark, base), _stops(spark, base), _filter(spark, base))


def overview_totals(spark: SparkSession, base: str) -> DataFrame:
    return _dashboard(spark, base)["totals"].drop(*overview.LEAD_TIME_TEXTS)


def overview_attempts(spark: SparkSession, base: str) -> DataFrame:
    return _dashboard(spark, base)["attempts"]


def overview_status_breakdown(spark: SparkSession, base: str) -> DataFrame:
    return _dashboard(spark, base)["status_breakdown"]


def overview_by_month(spark: SparkSession, base: str) -> DataFrame:
    return _dashboard(spark, base)["by_month"]


def overview_by_week(spark: SparkSession, base: str) -> DataFrame:
    return _dashboard(spark, base)["by_week"]


def overview_by_partner(spark: SparkSession, base: str) -> DataFrame:
    return _dashboard(spark, base)["by_partner"]


def dashboard_overview(spark: SparkSession, base: str) -> DataFrame:
    """The whole dashboard response for the default request, as one row."""
    scope = default_scope(spark, base)
    flt = scope.order_filter()
    cmap = tables.read_table(spark, base, tables.COMPANY_MAP)
    request = (
        cmap.filter(F.col("companyId") == scope.company_id)
        .orderBy("map_ordinal")
        .limit(1)
        .select(
            F.col("companyId"),
            F.col("name").alias("company_name"),
            F.lit(scope.year).alias("year"),
            F.lit(None).cast("int").alias("month"),
            F.lit(None).cast("string").alias("service"),
            F.lit(None).cast("string").alias("order_type"),
            F.array(*[F.lit(x) for x in flt.excluded]).cast("array<string>").alias("excluding_statuses"),
        )
    )
    orders = _orders(spark, base)
    missing = unavailable_fields(orders)
    parts = dashboards.company_dashboard(conform_orders(orders) if missing else orders, _stops(spark, base), flt.adapt_to(missing),
                                         by_order_date=bool(missing & {"o_confirmedDate", "o_completedDate"}))
    return overview.dashboard_document(parts, request)


def overview_month_from_rollup(spark: SparkSession, base: str, rollup_dir: str | None = None, company_id: str | None = None,
                               year: int | None = None, month: int | None = None) -> DataFrame:
    """One company's dashboard figures of a month, read from the stored rollups alone.

    The rollups lie in ``rollup_dir``, by default a fresh folder, and are built if they are missing. Once they are
    stored, neither orders nor attempts are read. Without parameters it is the first company's latest month.
    """
    raw, folder = tables.read_table(spark, base, tables.COMPANY_MAP), rollup_dir or new_run_folder(spark, "tenant-rollup")
    built = jobs.built_years(spark, folder)
    if not built or (year is not None and year not in built):
        wanted = year if year is not None else default_scope(spark, base).year
        jobs.tenant_rollup_build(_orders(spark, base), _stops(spark, base), raw, load_company_map(raw), wanted, folder)
        built = jobs.built_years(spark, folder)
    year = year if year is not None else max(built)
    month = month if month is not None else built[year]
    if company_id is None:
        company_id = load_company_map(raw).where(F.size("sql_keys") > 0).orderBy("map_ordinal").first()["companyId"]
    stored = overview.read_company_rollups(spark, folder, company_id, year, month)
    return overview.figures(overview.overview_from_rollups(stored)).select(
        F.lit(company_id).alias("companyId"), F.lit(f"{year:04d}-{month:02d}").alias("month"), "block", "item", "measure", "value")


def _reconcile_scope(spark, base) -> DataFrame:
    return reconcile.reconcile_scope(_orders(spark, base), _filter(spark, base))


def reconcile_by_status(spark: SparkSession, base: str) -> DataFrame:
    return reconcile.by_status(_reconcile_scope(spark, base), _filter(spark, base).excluded)


def reconcile_by_month(spark: SparkSession, base: str) -> DataFrame:
    return reconcile.by_month(_reconcile_scope(spark, base))


def reconcile_by_partner(spark: SparkSession, base: str) -> DataFrame:
    return reconcile.by_partner(_reconcile_scope(spark, base))


def reconcile_report(spark: SparkSession, base: str) -> DataFrame:
    """Writes the status, month and partner tables to a fresh folder under the
    work root and returns the summary row."""
    out = new_run_folder(spark, "reconcile")
    return reconcile.write_reconciliation(_reconcile_scope(spark, base), _filter(spark, base).excluded, out)


def three_readings(spark: SparkSession, base: str) -> DataFrame:
    return reconcile.three_readings(_orders(spark, base), _filter(spark, base))


def status_split(spark: SparkSession, base: str) -> DataFrame:
    return reconcile.status_split(_orders(spark, base), _filter(spark, base))


def monthly_gap(spark: SparkSession, base: str) -> DataFrame:
    return reconcile.monthly_gap(_orders(spark, base), _filter(spark, base))


def null_status(spark: SparkSession, base: str) -> DataFrame:
    return reconcile.null_status(_orders(spark, base), _filter(spark, base))


def counting_methods(spark: SparkSession, base: str) -> DataFrame:
    return reconcile.counting_methods(_orders(spark, base), _filter(spark, base))


def by_year(spark: SparkSession, base: str) -> DataFrame:
    return reconcile.by_year(_orders(spark, base), _filter(spark, base))


def partner_directory(spark: SparkSession, base: str) -> DataFrame:
    return reconcile.partner_directory(_orders(spark, base))


def order_types(spark: SparkSession, base: str) -> DataFrame:
    return definitions.order_types(_orders(spark, base), _filter(spark, base))


def _orders_target(spark, base) -> int | None:
    """The other report's order count for the default company and year, if it has one."""
    scope = default_scope(spark, base)
    start, _ = scope.period
    rows = (
        tables.read_table(spark, base, tables.REPORT_TARGETS)
        .filter((F.col("companyId") == scope.company_id) & (F.col("metric") == "orders")
                & (F.col("period_from") == F.lit(start)))
        .agg(F.max(F.col("expected_value").cast("bigint")))
        .collect()
    )
    return rows[0][0] if rows else None


def order_types_running(spark: SparkSession, base: str) -> DataFrame:
    return definitions.order_types_running(_orders(spark, base), _filter(spark, base), _orders_target(spark, base))


def _one_scope(spark, base) -> DataFrame:
    return definitions.scope_table(spark, _filter(spark, base))


def attempt_definitions(spark: SparkSession, base: str) -> DataFrame:
    out = definitions.attempt_definitions(_orders(spark, base), _stops(spark, base), _one_scope(spark, base),
                                          DEFAULT_TYPES)
    return out.drop("scope_id")


def first_time_definitions(spark: SparkSession, base: str) -> DataFrame:
    out = definitions.first_time_definitions(_orders(spark, base), _stops(spark, base), _one_scope(spark, base),
                                             DEFAULT_TYPES)
    return out.drop("scope_id")


def no_attempt_definitions(spark: SparkSession, base: str) -> DataFrame:
    out = definitions.no_attempt_definitions(_orders(spark, base), _stops(spark, base), _one_scope(spark, base),
                                             DEFAULT_TYPES)
    return out.drop("scope_id")


def delivery_definition_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Every report target against every competing definition of its metric."""
    cmap = load_company_map(tables.read_table(spark, base, tables.COMPANY_MAP))
    targets = tables.read_table(spark, base, tables.REPORT_TARGETS)
    return definitions.compare_with_targets(_orders(spark, base), _stops(spark, base), cmap, targets, DEFAULT_TYPES)


def _company_map(spark, base) -> DataFrame:
    return load_company_map(tables.read_table(spark, base, tables.COMPANY_MAP))


def company_map_load(spark: SparkSession, base: str) -> DataFrame:
    return _company_map(spark, base)


def client_map_json_load(spark: SparkSession, base: str) -> DataFrame:
    """The client maps saved as JSON settings; versions that can't be read are written to a report in the work folder."""
    versions = tables.read_table(spark, base, tables.CLIENT_MAP_VERSIONS)
    unreadable_versions(versions).write.parquet(f"{new_run_folder(spark, 'client-map')}/unreadable")
    return load_json_map(versions)


def ownership_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return tenancy.ownership_conflicts(_company_map(spark, base))


def map_audit(spark: SparkSession, base: str) -> DataFrame:
    return tenancy.map_audit(_company_map(spark, base))


def staff_name_lookup(spark: SparkSession, base: str) -> DataFrame:
    return tenancy.staff_name_lookup(_company_map(spark, base))


def unmapped_partners(spark: SparkSession, base: str) -> DataFrame:
    return tenancy.unmapped_partners(_orders(spark, base), _company_map(spark, base))


def entitlements_build(spark: SparkSession, base: str) -> DataFrame:
    identities = tables.read_table(spark, base, tables.IDENTITIES)
    return tenancy.entitlements(identities, _company_map(spark, base))


def isolation_violations(spark: SparkSession, base: str) -> DataFrame:
    return tenancy.isolation_violations(_company_map(spark, base))


def order_id_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return quality.order_id_duplicates(_orders(spark, base))


def orphan_stops(spark: SparkSession, base: str) -> DataFrame:
    return quality.orphan_stops(_stops(spark, base), _orders(spark, base))


def first_attempt_outcome(spark: SparkSession, base: str) -> DataFrame:
    return quality.first_attempt_outcome(_stops(spark, base))


def orders_ingest_validate(spark: SparkSession, base: str) -> DataFrame:
    """Reads both extracts under their declared schemas, writes quarantine and
    accepted tables to a fresh folder under the work root, returns the checks."""
    orders = tables.read_declared(spark, base, tables.ORDERS)
    stops = tables.read_declared(spark, base, tables.STOPS)
    return quality.run_ingest(orders, stops, new_run_folder(spark, "ingest"))


def _extract(spark, base, names=tables.EXTRACT_TABLES) -> dict[str, DataFrame]:
    return {n: tables.read_table(spark, base, n) for n in names}


def table_listing(spark: SparkSession, base: str) -> DataFrame:
    return profile.table_listing(_extract(spark, base))


def column_listing(spark: SparkSession, base: str) -> DataFrame:
    return profile.column_listing(_extract(spark, base))


def dataset_discovery(spark: SparkSession, base: str) -> DataFrame:
    """The distinct values of telling columns; the lists of tables and columns are written beside them, to a fresh folder."""
    names = (tables.ORDERS, tables.STOPS, tables.ORDERS_V1, tables.ATTEMPTS_V1)
    found, out = profile.discover(_extract(spark, base, names)), new_run_folder(spark, "discovery")
    for name, table in found.items():
        table.write.parquet(f"{out}/{name}")
    return spark.read.schema(found["distinct_values"].schema).parquet(f"{out}/distinct_values")


def schema_resolution_report(spark: SparkSession, base: str) -> DataFrame:
    """Logical fields resolved against the extract kept under earlier names; its orders are written under the logical names."""
    orders, attempts = (tables.read_table(spark, base, t) for t in (tables.ORDERS_V1, tables.ATTEMPTS_V1))
    report = resolution_report(spark, orders, attempts)
    project_orders(orders).write.parquet(f"{new_run_folder(spark, 'logical-orders')}/orders")
    return report


def legacy_orders_normalise(spark: SparkSession, base: str) -> DataFrame:
    """The earlier extract's orders; duration texts that can't be read are written to a report in a fresh folder."""
    orders = tables.read_table(spark, base, tables.ORDERS_V1)
    legacy.unreadable_durations(orders).write.parquet(f"{new_run_folder(spark, 'legacy-orders')}/unreadable_durations")
    return legacy.normalise_orders(orders)


def legacy_attempt_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return legacy.attempt_outcomes(tables.read_table(spark, base, tables.ATTEMPTS_V1))


def legacy_duration_averages(spark: SparkSession, base: str) -> DataFrame:
    return legacy.duration_averages(tables.read_table(spark, base, tables.ORDERS_V1))


def tenant_rollup_build(spark: SparkSession, base: str) -> DataFrame:
    """Builds every company's rollups of the latest year into a fresh folder
    under the work root and returns the stored order rollup."""
    raw = tables.read_table(spark, base, tables.COMPANY_MAP)
    return jobs.tenant_rollup_build(_orders(spark, base), _stops(spark, base), raw, load_company_map(raw),
                                    default_scope(spark, base).year, new_run_folder(spark, "tenant-rollup"))


def daily_order_cube(spark: SparkSession, base: str) -> DataFrame:
    return jobs.write_cube(jobs.daily_order_cube(_orders(spark, base)), new_run_folder(spark, "order-cube"))


def daily_attempt_cube(spark: SparkSession, base: str) -> DataFrame:
    cube = jobs.daily_attempt_cube(_orders(spark, base), _stops(spark, base))
    return jobs.write_cube(cube, new_run_folder(spark, "attempt-cube"))


def orders_current_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merges the whole extract into a fresh current-orders table."""
    orders = _orders(spark, base)
    root = new_run_folder(spark, "current-orders")
    jobs.upsert_current_orders(orders, f"{root}/table")
    return jobs.read_current_orders(spark, f"{root}/table", orders.columns)


# How far back from the latest update a monthly rollup build is taken to have been cut off.
REFRESH_LOOKBACK = dt.timedelta(days=30)


def late_row_refresh_scope(spark: SparkSession, base: str) -> DataFrame:
    """The months that late rows touch; their part of the daily order cube is rebuilt."""
    orders = _orders(spark, base)
    latest = orders.agg(F.max("LastUpdated")).collect()[0][0]
    months = jobs.late_row_refresh_scope(orders, latest - REFRESH_LOOKBACK)
    jobs.refresh_months(orders, months, new_run_folder(spark, "order-cube"))
    return months


def company_month_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return jobs.company_month_scorecard(_orders(spark, base), _stops(spark, base), _company_map(spark, base))


def approx_orders_by_partner_month(spark: SparkSession, base: str) -> DataFrame:
    return jobs.approx_orders_by_partner_month(_orders(spark, base))


def orders_stream_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Streams the orders table file by file into a fresh folder and returns
    the rollup once every file has arrived."""
    out = new_run_folder(spark, "orders-stream")
    stream = table_stream(spark, base, tables.ORDERS, tables.ORDERS_SCHEMA)
    stream_rollups.await_all(stream_rollups.start_orders_rollup(stream, out))
    return stream_rollups.read_orders_rollup(spark, out)


def stops_stream_outcomes(spark: SparkSession, base: str) -> DataFrame:
    out = new_run_folder(spark, "stops-stream")
    stream = table_stream(spark, base, tables.STOPS, tables.STOPS_SCHEMA)
    stream_rollups.await_all([stream_rollups.start_stop_outcomes(stream, out)])
    return stream_rollups.read_stop_outcomes(spark, out)


def partner_name_matching(spark: SparkSession, base: str) -> DataFrame:
    return matching.match_partners(_orders(spark, base), tables.read_table(spark, base, tables.COMPANY_MAP))


def company_directory(spark: SparkSession, base: str) -> DataFrame:
    return tenancy.company_directory(_company_map(spark, base))


def dashboard_requests_resolve(spark: SparkSession, base: str) -> DataFrame:
    requests, users = (tables.read_table(spark, base, t) for t in (tables.DASHBOARD_REQUESTS, tables.IDENTITIES))
    return tenancy.resolve_dashboard_requests(requests, users, _company_map(spark, base))


def attempt_sequence_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return partners.attempt_sequence_outcomes(_stops(spark, base))


def lead_time_spread(spark: SparkSession, base: str) -> DataFrame:
    return partners.lead_time_spread(_orders(spark, base))


def legacy_client_overview(spark: SparkSession, base: str) -> DataFrame:
    return legacy.client_overview(tables.read_table(spark, base, tables.ORDERS_V1))


def definition_fit_by_month(spark: SparkSession, base: str) -> DataFrame:
    targets = tables.read_table(spark, base, tables.REPORT_MONTH_TARGETS)
    return definitions.definition_fit_by_month(_orders(spark, base), _stops(spark, base), _company_map(spark, base), targets, DEFAULT_TYPES)


def partner_access_history(spark: SparkSession, base: str) -> DataFrame:
    return map_history.partner_access_history(tables.read_table(spark, base, tables.CLIENT_MAP_VERSIONS), _orders(spark, base))


def dashboards_publish(spark: SparkSession, base: str) -> DataFrame:
    """Every company's dashboard of the latest year, written to a fresh folder under the work root."""
    year = default_scope(spark, base).year
    return dashboards.publish_dashboards(_orders(spark, base), _stops(spark, base), _company_map(spark, base), new_run_folder(spark, "dashboards"), year)


def rollups_from_changes(spark: SparkSession, base: str) -> DataFrame:
    """Every company's rollup, kept current while orders arrive by the year of their update and attempts by that of their run."""
    orders, stops, out = _orders(spark, base), _stops(spark, base), new_run_folder(spark, "changes")
    arrival = lambda column: F.coalesce(F.year(column), F.lit(0))
    years = {r[0] for rows, column in ((orders, "LastUpdated"), (stops, "RunDate")) for r in rows.select(arrival(column)).distinct().collect()}
    for year in sorted(years):
        changes.apply_batch(orders.where(arrival("LastUpdated") == year), stops.where(arrival("RunDate") == year), f"{out}/log")
    return changes.publish_rollups(spark, f"{out}/log", _company_map(spark, base), out)


def order_histories(spark: SparkSession, base: str) -> DataFrame:
    """Stores orders and attempts by OrderID and brings them together from there."""
    folder = new_run_folder(spark, "by-order")
    stored = histories.store_by_order(_orders(spark, base), _stops(spark, base), folder, folder.rpartition("/")[2].replace("-", "_"))
    return histories.order_histories(stored.orders, stored.stops)


def dashboard_filter_store(spark: SparkSession, base: str) -> DataFrame:
    """Stores the orders for the dashboard's filters and tells how much of them each filter reads."""
    folder = f"{new_run_folder(spark, 'filter-store')}/orders"
    filter_store.store_for_filters(_orders(spark, base), folder)
    return filter_store.rows_read_by_filter(spark, folder)


def lead_times_any_period(spark: SparkSession, base: str) -> DataFrame:
    """Median and slow lead times of every company by month and year, from sketches stored under the work root."""
    path = f"{new_run_folder(spark, 'lead-times')}/sketches"
    summaries.store_lead_times(_orders(spark, base), path)
    return summaries.lead_times(spark, path, _company_map(spark, base))


def orders_never_in_status(spark: SparkSession, base: str) -> DataFrame:
    path = f"{new_run_folder(spark, 'order-sets')}/sketches"
    summaries.store_order_sets(_orders(spark, base), path)
    return summaries.orders_never_in_status(spark, path, _company_map(spark, base))


def order_type_combinations(spark: SparkSession, base: str) -> DataFrame:
    targets, raw = (tables.read_table(spark, base, t) for t in (tables.REPORT_MONTH_TARGETS, tables.COMPANY_MAP))
    return combinations.order_type_combinations(targets, raw, _orders(spark, base))


def company_history(spark: SparkSession, base: str) -> DataFrame:
    return legacy.company_history(_orders(spark, base), tables.read_table(spark, base, tables.ORDERS_V1), _company_map(spark, base))


def company_link_groups(spark: SparkSession, base: str) -> DataFrame:
    return map_history.company_link_groups(tables.read_table(spark, base, tables.CLIENT_MAP_VERSIONS))


def month_figures_over_time(spark: SparkSession, base: str) -> DataFrame:
    return restated.month_figures_over_time(_orders(spark, base), _company_map(spark, base))
