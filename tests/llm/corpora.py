"""Small synthetic corpora and brute-force reference implementations shared by the corpus tests."""

import random
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df

# Names of the operators' output and intermediate columns, in upper or lower case, plus one name that needs quoting.
CLASHING_NAMES = (
    *(
        "key",
        "KEY_",
        "row",
        "digest",
        "node",
        "hash",
        "start",
        "end",
        "count",
        "lines",
        "spans",
        "words",
        "parts",
    ),
    *(
        "shard",
        "slot",
        "hash_range",
        "range_start",
        "level_0",
        "draw",
        "tokens",
        "probability",
        "sampled",
        "topic",
    ),
    *(
        "severity",
        "grade",
        "toxic",
        "n_removed_lines",
        "token_ids",
        "digests_0",
        "others",
        "document",
        "a.b",
    ),
)


def make_documents(rows: Iterable[Sequence]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with at most three partitions."""
    return make_df("doc_id long, text string", rows).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in CLASHING_NAMES if name not in df.columns}
    )


def words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[object, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row[id_column] for row in rows}) == len(rows)
    return {row[id_column]: row for row in rows}


def reference_xxhash64(*values: bytes) -> int:
    """Compute Spark's xxhash64 as an unsigned integer. Pass strings as UTF-8 and integers as little-endian bytes."""
    return reduce(lambda seed, value: xxhash.xxh64_intdigest(value, seed), values, 42)


def hash_to_unit_interval(*values: bytes) -> float:
    """Map the top 52 bits of the values' hash to a float in (0, 1)."""
    return ((reference_xxhash64(*values) >> 12) + 0.5) / 2**52


def brute_force_components(
    items: dict[int, object], is_linked: Callable
) -> dict[int, tuple[int, int]]:
    """Compare all pairs and return each ID's degree and the smallest ID in its connected component."""
    adjacency = {
        a: [b for b in items if a != b and is_linked(items[a], items[b])] for a in items
    }
    component_ids = {}
    for root in sorted(items):
        stack = [root]
        while stack:
            if (current := stack.pop()) not in component_ids:
                component_ids[current] = root
                stack += adjacency[current]
    return {node: (len(adjacency[node]), component_ids[node]) for node in items}
