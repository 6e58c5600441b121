"""dealstar: a Spark library for a daily sales-deal warehouse and revenue forecasts.

The package reads daily deal extracts, keeps an insert-only star schema
(dimensions with stable surrogate keys, a calendar, a deal fact table and a
deal-product bridge), turns won deals into gap-free daily series and forecasts
them, all as DataFrame plans that Spark distributes.

Layout:

- ``functions``  column expressions (id resolution, time parsing, calendar fields)
- ``sources``    readers and writers of extracts, staging and warehouse tables
- ``operators``  reusable DataFrame transforms (keys, loads, series, models)
- ``plans``      composite jobs built from operators (warehouse build, reports)
- ``streaming``  Structured Streaming variants of the ingest and loads
- ``jobs``       one function per published job, taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
