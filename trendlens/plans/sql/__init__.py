"""Reference SQL (DuckDB dialect) stating what some jobs return, one file per job.

Each file is a query over the input tables registered as views under their
own names; tests compare the Spark job with it.  ``decoded_records.sql``,
``distinct_responses.sql`` and ``sliding_window_metrics.sql`` (the five
stored per-batch results) are shared parts, spliced in where a query names
them in braces.
"""

from __future__ import annotations

from importlib import resources

SHARED = ("decoded_records", "distinct_responses", "sliding_window_metrics")


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """The reference SQL of a job, with its shared parts spliced in."""
    text = _text(name)
    for part in SHARED:
        text = text.replace("{" + part + "}", _text(part).strip())
    return text


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name[:-4] not in SHARED
    )
