"""Reference SQL, in DuckDB's dialect, defining each job's expected output. The tests compare each job against it.

Each statement is stored in ``sql/<name>.sql`` next to the job's code. An ``${other}`` placeholder expands to the named
statement as a subquery. The statements favour clarity over speed and are meant for small tables.
"""

from importlib.resources import files
from string import Template

_PACKAGES = ("haysift.plans", "haysift.streaming")


def get_statement(name: str) -> str:
    """Load the statement ``name`` and expand its placeholders. The SQL expects views named after the tables."""
    for package in _PACKAGES:
        if (sql_file := files(package) / "sql" / f"{name}.sql").is_file():
            template = Template(sql_file.read_text(encoding="utf-8").strip())
            return template.substitute(
                {
                    ref: f"(\n{get_statement(ref)}\n)"
                    for ref in template.get_identifiers()
                }
            )
    raise KeyError(f"there is no SQL statement called {name!r}")
