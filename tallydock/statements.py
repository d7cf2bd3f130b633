"""Reference queries stored alongside the jobs. Each defines a job's default result in plain DuckDB SQL."""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def load_job_sql(job: Callable) -> str:
    """Load `<job name>.sql` from the job's package."""
    package = job.__module__.rpartition(".")[0]
    return (
        resources.files(package)
        .joinpath(f"{job.__name__}.sql")
        .read_text(encoding="utf-8")
    )
