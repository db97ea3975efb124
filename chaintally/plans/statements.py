"""Load the DuckDB reference queries in ``sql/``, which define each plan's expected output.

They use unpartitioned windows and recursive queries, so they suit validation, not large datasets.
CTEs used by several queries are defined once, in ``sql/shared/``.
"""

import re
from pathlib import Path

from chaintally.functions.hex_text import ZERO_ADDRESS

_SQL_DIR = Path(__file__).parent / "sql"


def names() -> list[str]:
    """Return the names of the plans that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    """Return a plan's reference query as self-contained SQL over the input tables."""
    return render_query((_SQL_DIR / f"{name}.sql").read_text())


def render_query(query: str) -> str:
    """Prepend the shared CTEs that a query depends on, and substitute ``$zero_address``.

    The CTEs read events from ``chain_events``, or from the relation that the query names in a
    comment such as ``-- events: caught_up_events``.
    """
    shared_ctes = {
        path.stem: path.read_text() for path in (_SQL_DIR / "shared").glob("*.sql")
    }
    if source_match := re.search(r"^-- events: (\w+)$", query, re.MULTILINE):
        shared_ctes["ledger_events"] = f"SELECT * FROM {source_match[1]}\n"
    used_ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in shared_ctes and name not in used_ctes:
                resolve_dependencies(shared_ctes[name])
                used_ctes[name] = shared_ctes[name]

    resolve_dependencies(query)
    if used_ctes:
        cte_sql = ",\n".join(
            f"{name} AS MATERIALIZED (\n{sql})" for name, sql in used_ctes.items()
        )
        query = f"WITH {cte_sql}\nSELECT * FROM (\n{query})"
    return query.replace("$zero_address", f"'{ZERO_ADDRESS}'")
