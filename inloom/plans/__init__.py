"""Whole jobs over the project tables.

Each job takes ``(spark, data_dir)``: ``data_dir`` holds one Parquet table per
input (topic_messages, consumer_progress, csv_sources, csv_lines,
staged_lines, contact_records, employee_records). Jobs that write put their
output in a fresh folder under ``spark.checkpoint.dir``. Reference SQL kept
beside a job states the same result over the same tables for testing.
"""
