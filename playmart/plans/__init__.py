"""Warehouse-level jobs: run or resume a full refresh, and export to a database."""
