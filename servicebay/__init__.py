"""servicebay: workshop-chain analytics on Spark.

The package turns the raw tables of a chain of vehicle service workshops
(customers, vehicles, a service catalog, spare-part stock, an invoice change
feed and branch landing files) into a typed core layer, mart views, KPIs,
recommendations, forecasts and alerts.  Every job is a DataFrame plan that
Spark runs at scale; nothing passes whole through the driver.

Layout:
    functions/  column expressions (parsing, status rules, rounding)
    sources/    raw table access, landing typing, the versioned lake, file I/O
    operators/  reusable building blocks (current invoices, line items, ranks)
    plans/      the jobs: marts, KPIs, portfolio, forecasts, alerts, quality
    streaming/  incremental ingestion with Structured Streaming
"""

from servicebay.context import Tables, job

__all__ = ["Tables", "job"]
