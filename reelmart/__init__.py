"""A film catalogue and country indicator warehouse on PySpark."""

__version__ = "0.1.0"
