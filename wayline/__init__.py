"""Transit-line loading, ride-share analytics and corpus preparation on PySpark."""

__version__ = "0.1.0"
