"""trailmark: marketing attribution and conversion analytics on Apache Spark.

The package turns raw landing-page traffic (page hits, conversion requests,
delivery receipts), commerce data (purchases and their lines), CRM leads and
ad-platform exports into sessions, an enriched conversion event log, spend
tables and the reports a marketing team reads: lead sources, revenue, sales
funnel, channel attribution, cost per lead, return on ad spend and tracking
health.

Layout:

* ``functions``  - column expressions (URL, cookie, user-agent, id and
  contact rules) used inside DataFrame operators; all JVM-side built-ins.
* ``sources``    - declared schemas, table reads and the partition-rewriting
  sinks used for upserts.
* ``operators``  - DataFrame -> DataFrame building blocks (hit enrichment,
  session fold, as-of enrichment, conversion log, spend upserts...).
* ``plans``      - the report and job entry points, one function per report,
  each taking ``(spark, data_dir)``.
* ``streaming``  - Structured Streaming jobs sharing the batch operators.
"""

__version__ = "0.1.0"
