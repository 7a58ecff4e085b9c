"""Maintenance jobs and analytics reports for the ride-share tables."""
