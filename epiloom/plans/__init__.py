"""Predefined jobs that combine sources, operators and sinks.

Each job takes a Spark session and an input directory and returns its result. Jobs that also write output
accept an ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
