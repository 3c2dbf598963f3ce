"""tillroll: sales analytics over invoice-line data, written as Spark DataFrame jobs.

The package turns a table of invoice lines (one row per line of a shop's
invoices) into the reports a sales team asks for: customer and product
rankings, period-over-period change, moving averages, medians, revenue
shares, data-quality checks, load and amendment handling, and streaming
versions of the daily figures.

Layout:

* ``sources``    fixed schemas and readers for the input tables
* ``functions``  column expressions shared by every report (revenue, periods, rounding)
* ``operators``  schema-independent DataFrame transforms (roll-ups, ranks, frames)
* ``plans``      the reports themselves, each a short composition of operators
* ``streaming``  Structured Streaming jobs that keep tables current as data arrives
* ``jobs``       one function per report taking ``(spark, folder)``
"""

__all__ = ["jobs"]
