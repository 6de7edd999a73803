"""Independent DuckDB SQL reference implementations used to test job results.

Each statement is stored in the ``sql`` directory next to its job and references tables by name.
Within a file, ``$name`` expands to the contents of the SQL file with that name.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_statement(name: str) -> str:
    """Load the SQL for the named job or fragment, recursively expanding placeholders."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {key: load_statement(key) for key in template.get_identifiers()}
    )


def list_sql_jobs() -> list[str]:
    """Return the sorted names of jobs that have a reference SQL statement."""
    return sorted(
        name for name, path in _SQL_FILES.items() if path.parent.name == "sql"
    )
