"""Load the reference SQL stored alongside each package's queries.

Each file reimplements a query in plain DuckDB SQL over the input tables. Jobs never run this SQL;
the tests use it to verify the Spark results.
"""

from pathlib import Path
from string import Template

_PACKAGE_ROOT = Path(__file__).parent


def list_sql_names() -> set[str]:
    """Return the names of the library's SQL files, both queries and shared subqueries."""
    return {path.stem for path in _PACKAGE_ROOT.glob("*/sql/*.sql")}


def load_sql(name: str, *extra_roots: Path) -> str:
    """Load ``<package>/sql/<name>.sql``, replacing each ``$other`` with that file's query."""
    matches = [
        path
        for root in (_PACKAGE_ROOT, *extra_roots)
        for path in root.glob(f"*/sql/{name}.sql")
    ]
    if len(matches) != 1:
        raise LookupError(f"expected one {name}.sql, found {len(matches)}")
    template = Template(matches[0].read_text(encoding="utf-8"))
    subqueries = {
        ref: f"(\n{load_sql(ref, *extra_roots)})" for ref in template.get_identifiers()
    }
    return template.substitute(subqueries)
