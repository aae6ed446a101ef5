"""Batch jobs. Each takes a SparkSession and a source of input tables, and returns a DataFrame.

Any other parameters are keyword arguments with defaults. See ``daybook.sources.inputs.Inputs`` for
the supported sources.
"""
