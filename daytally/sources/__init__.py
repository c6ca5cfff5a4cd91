"""Readers that load and validate event logs from files, catalog tables, databases and text exports."""
