"""Reference SQL that defines each query's expected result independently of the Spark code.

The statements are written for DuckDB and stored in the `sql` folder next to the code they describe.
A statement can include another file with `${file_name}`.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether `name` has reference SQL. Estimates, fitted models and byte sizes do not."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load `<name>.sql` with its includes expanded."""
    return expand_includes(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Recursively replace each `${file_name}` placeholder with that file's SQL."""
    template = Template(sql)
    return template.substitute(
        {name: load_statement(name) for name in template.get_identifiers()}
    )
