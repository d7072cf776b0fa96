"""Reading the extract tables.

Every table is one parquet dataset ``<base>/<name>.parquet``.  The declared
schemas below are the declared shape of the extract; :func:`read_declared` reads
with them and fails on files that do not fit, while :func:`read_table` reads
what is there (schema from the parquet footer), which is what the reports use
so that renamed or missing optional columns stay visible to the resolver.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDERS = "wms_orders"
STOPS = "wms_stops"
COMPANY_MAP = "company_map"
IDENTITIES = "identities"
ORDERS_V1 = "orders_v1"
ATTEMPTS_V1 = "attempts_v1"
REPORT_TARGETS = "report_targets"
CLIENT_MAP_VERSIONS = "client_map_versions"
DASHBOARD_REQUESTS = "dashboard_requests"
REPORT_MONTH_TARGETS = "report_month_targets"

# The seven tables of the extract, in the order profiling jobs list them.
EXTRACT_TABLES = (ORDERS, STOPS, COMPANY_MAP, IDENTITIES, ORDERS_V1, ATTEMPTS_V1, REPORT_TARGETS)

ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("OrderID", T.LongType()),
        T.StructField("OrderNumber", T.StringType()),
        T.StructField("PartnerName", T.StringType()),
        T.StructField("OrderCharges", T.DecimalType(12, 2)),
        T.StructField("OrderWeight", T.DecimalType(12, 2)),
        T.StructField("OrderCube", T.DecimalType(10, 3)),
        T.StructField("OrderItemsCount", T.LongType()),
        T.StructField("ServiceLevelName", T.StringType()),
        T.StructField("OrderTypeName", T.StringType()),
        T.StructField("OrderStatusName", T.StringType()),
        T.StructField("OrderStatusCompleteFlag", T.IntegerType()),
        T.StructField("DelOnTimeFlag", T.IntegerType()),
        T.StructField("OrderDate", T.TimestampNTZType()),
        T.StructField("OrderConfirmedDate", T.TimestampNTZType()),
        T.StructField("OrderCompletedDate", T.TimestampNTZType()),
        T.StructField("OrderTimeConfToBook", T.LongType()),
        T.StructField("OrderTimeBookToCompleted", T.LongType()),
        T.StructField("OrderTimeConfToCompleted", T.LongType()),
        T.StructField("OrderBookingReqFlag", T.IntegerType()),
        T.StructField("OrderBookingConfFlag", T.IntegerType()),
        T.StructField("LastUpdated", T.TimestampNTZType()),
    ]
)

STOPS_SCHEMA = T.StructType(
    [
        T.StructField("StopID", T.LongType()),
        T.StructField("OrderID", T.LongType()),
        T.StructField("PartnerName", T.StringType()),
        T.StructField("ServiceLevelName", T.StringType()),
        T.StructField("RunDate", T.TimestampNTZType()),
        T.StructField("StopStatusCompleteFlag", T.IntegerType()),
        T.StructField("StopStatusFailedFlag", T.IntegerType()),
        T.StructField("StopStatusOutstandingFlag", T.IntegerType()),
        T.StructField("StopTimeOnTimeFlag", T.IntegerType()),
        T.StructField("StopTimeLateFlag", T.IntegerType()),
        T.StructField("StopTimeEarlyFlag", T.IntegerType()),
    ]
)

COMPANY_MAP_SCHEMA = T.StructType(
    [
        T.StructField("map_ordinal", T.IntegerType()),
        T.StructField("companyId", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("sqlKey", T.ArrayType(T.StringType())),
        T.StructField("domains", T.ArrayType(T.StringType())),
        T.StructField("emails", T.ArrayType(T.StringType())),
    ]
)

IDENTITIES_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("groups", T.ArrayType(T.StringType())),
    ]
)

DECLARED_SCHEMAS = {
    ORDERS: ORDERS_SCHEMA,
    STOPS: STOPS_SCHEMA,
    COMPANY_MAP: COMPANY_MAP_SCHEMA,
    IDENTITIES: IDENTITIES_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one extract table as stored."""
    return spark.read.parquet(table_path(base, name))


def schema_mismatches(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Differences between a file's schema and the declared one (empty when it fits)."""
    problems = []
    have = {f.name: f.dataType for f in actual.fields}
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return problems


def read_declared(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a table under its declared schema; raise when one of its files has a column of another type,
    or none has a column at all."""
    declared = DECLARED_SCHEMAS[name]
    try:  # reads the schemas of all files, side by side
        stored = spark.read.option("mergeSchema", "true").parquet(table_path(base, name))
    except (PySparkException, Py4JJavaError) as error:
        if "MERGE_SCHEMA" not in str(error):
            raise
        raise ValueError(f"{name} does not fit its declared schema: its files differ in the type of a column") from error
    problems = schema_mismatches(stored.schema, declared)
    if problems:
        raise ValueError(f"{name} does not fit its declared schema: " + "; ".join(problems))
    return spark.read.schema(declared).parquet(table_path(base, name))
