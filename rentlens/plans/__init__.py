"""Whole jobs: each reads a folder of stored tables and returns a DataFrame.

``rentlens.plans.jobs`` has one function per report or dataset, taking
``(spark, tables_dir)``; ``rentlens.plans.ingest`` holds the page-ingest jobs
that also write their outputs (listing CSV, quarantine table).
"""
