"""Readers for the inputs of the ingestion jobs."""
