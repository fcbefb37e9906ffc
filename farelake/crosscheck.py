"""Reference queries in DuckDB SQL for validating job results.

Each query is stored under the job's name in the `sql` folder of its package and reads the input
tables as views. A `$name` placeholder expands to the shared fragment `plans/sql/<name>.sql`.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files


def expected_sql(job: Callable) -> str:
    """Return the DuckDB query that computes the expected result of `job`."""
    return _load_sql(job.__module__.rpartition(".")[0], job.__name__)


def expand_sql_fragments(sql: str) -> str:
    """Recursively replace each `$name` placeholder with its shared SQL fragment."""
    return re.sub(
        r"\$(\w+)", lambda match: _load_sql("farelake.plans", match[1]), sql.strip()
    )


def _load_sql(package: str, name: str) -> str:
    return expand_sql_fragments(
        (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    )
