"""Load the reference SQL that defines a job's expected result.

Each job that can be expressed in SQL has a ``<job name>.sql`` file next to its module. The SQL
targets DuckDB and favors clarity over scalability. Tests compare the job's output against it.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_DEFINITIONS_PATH = Path(__file__).parent / "entities" / "vocabulary.sql"


def statement_path(job: Callable) -> Path:
    """Return the path of the job's reference SQL file, which may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def load_statement(job: Callable) -> str:
    """Load the job's reference SQL as a self-contained query over the source tables."""
    return with_shared_definitions(statement_path(job).read_text(encoding="utf-8"))


def with_shared_definitions(sql: str) -> str:
    """Prepend the shared CTEs, such as ``sale`` and ``chat``, to a query."""
    return (
        f"{_SHARED_DEFINITIONS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{sql})"
    )
