"""Reference implementations of each query in plain DuckDB SQL, used by the tests to compute expected results.

The statements favour clear correctness over performance: they sort whole groups and compare all
pairs. Columns with implementation-defined values, such as generated ids, are omitted. A statement
can include another as a subquery with a `${name}` placeholder.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def load_sql_spec(name: str, folder: Path = SQL_FOLDER) -> str:
    """Load the named statement from `folder`, falling back to `SQL_FOLDER`, and inline its subqueries."""
    path = folder / f"{name}.sql"
    sql = (path if path.exists() else SQL_FOLDER / path.name).read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_spec(match[1], folder)})", sql
    )
