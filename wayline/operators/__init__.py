"""DataFrame operators that Spark lacks, or whose standard implementations fail on skewed data."""
