"""Column functions: pure expressions that stay inside Spark's generated code."""
from tidemark.functions.timestamps import iso_instant

__all__ = ["iso_instant"]
