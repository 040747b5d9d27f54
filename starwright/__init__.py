"""starwright: a Spark-native sales warehouse.

Turns raw CRM and ERP extracts into a sales star schema in three layers:
raw (bronze), cleaned (silver) and business-ready (gold), plus the data-quality
checks and analytical reports that run over them.

Every step is a lazy DataFrame built from built-in Spark SQL expressions, so
Catalyst prunes columns, pushes filters into Parquet scans and plans shuffles;
no table rows pass through Python.
"""

from starwright.plans.warehouse import Warehouse, read_sources

__all__ = ["Warehouse", "read_sources"]
