"""Reference implementations of the plans in plain DuckDB SQL over the same tables.

The queries favor clarity over performance. The tests compare each plan with its reference query.
In a SQL file, ``$name`` expands to the query in ``name.sql`` as a subquery.
"""

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """Load ``name.sql`` and recursively expand its subquery references."""
    sql = files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{load_sql(match[1])})", sql)
