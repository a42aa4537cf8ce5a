"""Declarative batch ETL on PySpark: named inputs, ordered DataFrame steps, declared outputs."""

__version__ = "0.1.0"
