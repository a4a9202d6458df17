"""Batch jobs.

A job is a function ``(spark, input_dir, output_dir=None) -> DataFrame`` that reads raw tables, writes its
outputs and returns its main result. Its transformation logic is a separate DataFrame function that can be used
on its own. Each ``sql`` folder holds equivalent DuckDB queries, and the tests compare the two sets of results.
"""
