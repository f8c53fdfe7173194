"""Layered sales analytics on Spark.

Operational retail tables (categories, customers, products, orders and order
lines) are landed in a bronze layer as raw JSON envelopes and typed copies,
cleaned into silver tables, aggregated into gold marts, and checked by data
quality rules.  Every step is a DataFrame transformation that Catalyst plans
and Spark runs in parallel; nothing is pulled through the driver apart from
small check verdicts and cursor marks.

Subpackages:

* ``functions``  - column expressions shared by the jobs (rounding, UTC
  calendar fields, JSON time parsing, row fingerprints).
* ``sources``    - reading source tables, raw envelopes, bronze normalization
  and cursor extracts.
* ``operators``  - silver cleaning, gold marts, data checks, reports, order
  history and reconciliation.
* ``plans``      - layer storage (catalog tables), refresh and sync jobs.
* ``streaming``  - Structured Streaming versions of the raw and line jobs.
* ``jobs``       - one ``(spark, source_dir)`` entry per named query.
"""

__version__ = "0.1.0"
