"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import table

DOCS_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
_STOP_WORDS = "the of and to a in is that".split()


def make_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(count)
    ]


def make_sentence(seed: int, count: int = 14) -> str:
    return " ".join(make_words(seed, count)).capitalize() + "."


def prose(seed: int, lines: int = 5) -> str:
    return "\n".join(make_sentence(seed * 1_000_003 + line) for line in range(lines))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts` with sequential IDs starting at 0."""
    return table(spark, DOCS_SCHEMA, *enumerate(texts))


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns whose values equal their names, including one whose name needs quoting."""
    return df.select("*", *(F.lit(name).alias(name) for name in (*names, "odd.`name")))


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
