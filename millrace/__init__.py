"""Ingestion, enrichment, classification and forecasting jobs for Apache Spark.

The building blocks are column expressions (``functions``), DataFrame transformations
(``operators``), readers and writers (``sources`` and ``sinks``), and their incremental versions
(``streaming``). ``plans`` composes them into schedulable jobs, with one package per subject area.
"""

__version__ = "0.1.0"
