"""Load, summarise and analyse market order books with PySpark."""

__version__ = "0.1.0"
