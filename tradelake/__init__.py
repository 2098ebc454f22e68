"""Marketplace analytics on Spark.

The library ingests the raw exports of a marketplace (purchases, their lines,
payments and reviews, buyers, sellers and products), cleans them, builds four
analysis-ready marts, checks them against data-quality rules and publishes them
to a warehouse.  Everything is expressed as DataFrame operations so that the
work is planned by Catalyst and spread over a cluster.

Sub-packages:

``sources``    landing folders, CSV and zip ingest, catalog tables and JDBC.
``functions``  column expressions shared by the jobs (status tests, measure
               parsing, time differences, file-name rules).
``operators``  reusable building blocks: totals, ranks, data-quality checks,
               integrity reports and approximate sketches.
``plans``      the marts, the reports and the end-to-end job.
``streaming``  Structured Streaming versions of ingest and hourly reports.
"""

__version__ = "0.1.0"
