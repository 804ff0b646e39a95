"""Batch jobs, organised into one package per subject area.

Each package exports its jobs. A job takes a SparkSession and a source folder and returns a
DataFrame; jobs that write tables also take an ``output`` folder. Jobs are composed of DataFrame
transformations that can be used independently. Each package's ``sql`` module contains equivalent
DuckDB reference queries, which the tests use to verify the jobs' results.
"""
