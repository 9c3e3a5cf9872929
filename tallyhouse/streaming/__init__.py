"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job takes `(spark, input_dir, output_dir)` and a `Pace`, processes the available files and returns its
table. Checkpoints are stored in the output folder, so rerunning a job with the same folder resumes the stream. No
job uses a watermark, so late rows are never dropped.
"""
