"""Load raw JSON lines into typed staging tables and quarantine rejected records."""
