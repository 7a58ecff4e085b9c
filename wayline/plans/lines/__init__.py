"""Ingest public transport lines from the line service and report on the loaded data."""
