"""Data quality checks that validate tables against their declared rules."""
