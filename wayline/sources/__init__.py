"""Readers for input tables and landing zones, always with an explicit schema."""
