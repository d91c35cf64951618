"""Retail-sales analytics on Apache Spark: a sales fact and its summaries,
reports, market-basket analysis, data-quality checks, CSV landing, streaming
upkeep and models over an online shop's stored tables.

Run a job with ``tillwise.jobs.<name>(spark, tables_dir)`` or
``python -m tillwise <name> <tables_dir>``.
"""
