"""Batch jobs.

Each job takes a SparkSession and the directory of input tables, and returns its result. Jobs that
write tables also take ``output_dir`` and return their output, read back from storage.
"""
