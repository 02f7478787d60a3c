"""Helpers for the `*_sql` modules, which define each job's expected output in plain DuckDB SQL.

These reference queries read the raw tables as views. They favour clear correctness over performance,
share no logic with the Spark jobs, and are used only to test them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping


def build_query(query: str, relations: Mapping[str, str]) -> str:
    """Prepend the `relations` that `query` depends on as CTEs. Each may reference earlier ones."""
    ctes, combined_sql = [], query
    for name, sql in reversed(relations.items()):
        if re.search(rf"\b{name}\b", combined_sql):
            ctes.insert(0, f"{name} AS MATERIALIZED ({sql})")
            combined_sql += f" {sql}"
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM ({query})" if ctes else query


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL ".join(f"({query})" for query in queries)


def comma_join(items: Iterable[str]) -> str:
    return ", ".join(items)


def percent(numerator: str, denominator: str) -> str:
    """Return SQL for 100 * numerator / denominator, rounded half up to two decimals."""
    return f"((20000 * {numerator}::HUGEINT + {denominator}) // nullif(2 * {denominator}, 0))::DOUBLE / 100"


def ratio(numerator: str, denominator: str, default: str = "NULL") -> str:
    return f"CASE WHEN {denominator} > 0 THEN {numerator} / {denominator} ELSE {default} END"


def pack_columns(relation: str, columns: Iterable[str], output_col: str) -> str:
    """Return SQL that selects from `relation` with `columns` packed into one array, sorted by column name."""
    names = sorted(columns)
    elements = comma_join(f"{name}::DOUBLE" for name in names)
    return f"SELECT * EXCLUDE ({comma_join(names)}), [{elements}] AS {output_col} FROM {relation}"
