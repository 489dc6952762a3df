"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The statements favor obvious correctness over performance, and the tests compare job output against
them. Each directory corresponds to the job module of the same name; ``shared`` holds common CTEs.

A first line ``-- uses: a, b`` declares the statements that a file depends on and queries as tables.
``a_of_b`` is the statement ``a`` with its ``input`` table bound to ``b``. As is the default in
DuckDB, nulls sort last in both ascending and descending order.
"""

import functools
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@functools.cache
def _list_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def _collect_dependencies(name: str, ctes: dict[str, str]) -> dict[str, str]:
    """Add ``name`` and its transitive dependencies to ``ctes`` in topological order."""
    file_stem, _, input_table = name.partition("_of_")
    sql = _list_sql_files()[file_stem].read_text(encoding="utf-8")
    if sql.startswith(_USES_DIRECTIVE):
        first_line, _, sql = sql.partition("\n")
        for dependency in first_line.removeprefix(_USES_DIRECTIVE).split(","):
            _collect_dependencies(dependency.strip(), ctes)
    if input_table.partition("_of_")[0] in _list_sql_files():
        _collect_dependencies(input_table, ctes)
    ctes.setdefault(
        name,
        f"WITH input AS (FROM {input_table}) FROM (\n{sql})" if input_table else sql,
    )
    return ctes


def has_statement(name: str) -> bool:
    """Return whether the job ``name`` has reference SQL; approximations and models have none."""
    return name in _list_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained query for the file ``name``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _collect_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
