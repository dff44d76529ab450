"""Retail demand forecasting and stock planning on Apache Spark.

The package contains column expressions (``functions``), DataFrame transformations (``operators``),
demand models (``models``), readers and persisted results (``sources``), streaming sinks
(``streaming``), and the jobs that compose them (``plans``).
"""

__version__ = "0.1.0"
