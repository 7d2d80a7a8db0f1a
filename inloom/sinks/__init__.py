"""Writers: target tables, staging folders, topic logs and quarantine tables."""
