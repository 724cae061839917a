"""Reference SQL for jobs whose result SQL can state exactly.

Each ``<job>.sql`` file beside the job modules computes the job's result over
the raw tables registered as views under their own names. Tests run the SQL in
DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("courtside.plans").joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("courtside.plans").iterdir() if p.name.endswith(".sql"))
