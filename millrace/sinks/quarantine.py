"""Quarantine sink for rejected records, so that invalid input is never silently dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.sinks.files import write_load


def write_quarantine(
    rejects: DataFrame, folder: str, load_id: str | None = None
) -> str:
    """Append rejected rows to ``folder`` as a single load and return the partition path.

    ``rejects`` must have a ``reason`` column explaining why each row was rejected.
    """
    if "reason" not in rejects.columns:
        raise ValueError(f"the rejects for {folder} have no reason")
    return write_load(rejects, folder, load_id)
