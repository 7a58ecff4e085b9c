"""Approximate aggregations using sketches: fixed-size, mergeable summaries built map-side."""
