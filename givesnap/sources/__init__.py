"""Table schemas, readers, ledger ingestion and extract validation."""
