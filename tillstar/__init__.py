"""A retail sales mart and social-post analytics on PySpark."""

__version__ = "0.1.0"
