"""Spark jobs for a car-rental data lake.

The package turns raw lake inputs into published tables: competitor offer
prices, an issue-tracker mart, service-desk outage and availability tables,
landed-file reconciliation, Parquet schema upkeep and small operational
reports.  Every job is a DataFrame plan; I/O happens only at the edges
(``sources`` and ``sinks``).
"""

__all__ = ["session"]
