"""Reference SQL implementations of the jobs, in DuckDB's dialect.

The queries compare every key with every term, so they are only suitable for small tables. Tests
validate job output against them, and they specify edge cases more precisely than prose can.
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def shared_relations() -> str:
    """Return the ``WITH`` clause of CTEs (keys, terms, matches, etc.) shared by all queries."""
    return (
        files("namesieve").joinpath("shared_relations.sql").read_text(encoding="utf-8")
    )


def has_sql_definition(job: Callable) -> bool:
    """Check whether a job has a reference query. Approximate and ML-based jobs do not."""
    return _get_sql_file(job).is_file()


def load_sql_definition(job: Callable) -> str:
    """Load ``<job name>.sql`` from the job's package and add the shared CTEs to make it runnable."""
    query = _get_sql_file(job).read_text(encoding="utf-8")
    return f"{shared_relations()}SELECT * FROM (\n{query})"


def _get_sql_file(job: Callable) -> Traversable:
    package = job.__module__.rpartition(".")[0]
    return files(package).joinpath(f"{job.__name__}.sql")
