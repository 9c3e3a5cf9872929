"""Batch jobs and reports, with one package per business domain.

A job is a function that takes `(spark, input_dir)` and returns a DataFrame. Jobs that write tables also take an
`output_dir`; if it is omitted, they do a dry run that writes to the session's scratch directory.
"""
