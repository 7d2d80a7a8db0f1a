"""inloom: contact and employee ingestion on Spark.

The package loads delimited contact records from a message topic and employee
CSV exports into SQL-style target tables, in batch or as a checkpointed stream.

Layout:
  functions/  column expressions (UTF-8 payloads, ';' records, CSV fields, SQL types)
  sources/    readers: project tables, text folders, topic logs, URL fetches, JDBC
  sinks/      writers: target tables, staging folders, topic logs, quarantine
  operators/  DataFrame -> DataFrame building blocks (offsets, ids, CSV exports, ...)
  plans/      whole jobs over the project tables, one function per job
  streaming/  Structured Streaming loads with exactly-once micro-batch commits
"""

__version__ = "0.1.0"
