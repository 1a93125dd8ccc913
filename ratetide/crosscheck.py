"""Reference queries in DuckDB SQL for validating job output.

Each query is stored next to its job as ``<job name>.sql`` and reads the input tables by name.
A ``$name`` placeholder expands to the common table expressions in ``operators/<name>.sql``.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def expand_sql_fragments(statement: str) -> str:
    """Recursively replace each ``$name`` placeholder in ``statement`` with its SQL fragment."""

    def load_fragment(match: re.Match) -> str:
        return expand_sql_fragments(
            (files("ratetide.operators") / f"{match[1]}.sql")
            .read_text("utf-8")
            .rstrip()
        )

    return re.sub(r"\$([a-z_]+)", load_fragment, statement)


def _get_sql_file(job: Callable) -> Traversable:
    return files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"


def has_sql(job: Callable) -> bool:
    """Return whether ``job`` has a reference query. Approximate and model-based jobs do not."""
    return _get_sql_file(job).is_file()


def load_job_sql(job: Callable) -> str:
    """Load the reference query for ``job``. The query assumes the job's default arguments."""
    return expand_sql_fragments(_get_sql_file(job).read_text("utf-8"))
