"""Tenant-scoped order and delivery-attempt analytics on Spark.

The package turns a warehouse extract (orders, delivery attempts, a client map)
into re-aggregatable rollups, dashboard tables, reconciliations, definition
comparisons, data-quality reports and tenancy audits.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL built-ins; the
``plans`` package wires operators to tables in a folder of parquet files.
"""

from dropledger.functions.filters import OrderFilter
from dropledger.session import build_session, work_root

__all__ = ["OrderFilter", "build_session", "work_root"]
