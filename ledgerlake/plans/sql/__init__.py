"""Reference SQL of the reports, in the DuckDB dialect, over the raw replicas as views.

Each file states what one report returns, written independently of the
DataFrame code, so that tests can compare the two.  The views are named after
the replicas: ``rep_customers``, ``rep_accounts`` and so on.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of a report, by file name without extension."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
