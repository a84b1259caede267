"""Source ingestion jobs: extract names, normalize them to keys and quarantine invalid rows."""
