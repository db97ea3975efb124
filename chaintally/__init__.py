"""Index token event logs and analyse balances and delegated voting with PySpark."""

__version__ = "0.2.0"
