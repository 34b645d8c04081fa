"""Reference SQL queries that the tests use to verify job output.

The queries live in a `sql` directory next to each job's code. They are written for DuckDB and
reference the source tables by name. A `${other}` placeholder expands to the query in `other.sql`.
"""

from pathlib import Path
from string import Template

_PACKAGE = Path(__file__).parent


def has_sql_spec(name: str) -> bool:
    """Check whether this package has a SQL spec called `name`. Estimates and models have none."""
    return any(_PACKAGE.glob(f"*/sql/{name}.sql"))


def load_sql_spec(name: str, *search_dirs: Path) -> str:
    """Load the SQL spec `name` from `search_dirs` or this package, expanding its placeholders."""
    matches = (
        path
        for root in (*search_dirs, _PACKAGE)
        for path in root.glob(f"*/sql/{name}.sql")
    )
    path = next(matches, None)
    if path is None:
        raise FileNotFoundError(f"There is no {name}.sql")
    template = Template(path.read_text(encoding="utf-8"))
    subqueries = {
        key: load_sql_spec(key, *search_dirs) for key in template.get_identifiers()
    }
    return template.substitute(subqueries)
