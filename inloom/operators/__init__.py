"""DataFrame -> DataFrame building blocks of the ingestion jobs."""
