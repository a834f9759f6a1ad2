"""Reference SQL (DuckDB dialect) stating what each job returns, used to test the Spark jobs.

Each ``<job>.sql`` holds the job's final query; ``_staging_views.sql`` defines the warehouse
tables from the staging tables as common table expressions shared by all of them. The staging
tables are expected as views named after the tables. Queries about tracks also read ``dim_track``,
the stored track dimension.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def needs_dim_track(name: str) -> bool:
    """Whether the query reads the track dimension besides the staging tables."""
    return "dim_track " in (_HERE / f"{name}.sql").read_text().replace("\n", " ").replace(")", " ")
