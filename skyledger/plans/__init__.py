"""Batch jobs and reports.

Most consist of two functions: a DataFrame transformation, and an entry point that takes
``(spark, data_dir)`` and runs it on the tables or the delivery in that directory.
"""
