"""Warehouse jobs and analytical queries.

Each job comes in two forms: a pure ``DataFrame -> DataFrame`` builder that does the data
work lazily, and a job function taking ``(spark, source_dir, ...)`` that reads the raw
tables, runs the builder and, for layer tables, publishes the result.
"""
