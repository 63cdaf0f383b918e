"""Synthetic test data and reference implementations of the operators."""

import random
import string
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "band base block bucket cell copies count digest doc group host id_hash identity item key kept leaves line lines "
    "node payload quality rank route row salt score source_key spans template vector weight words"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("mine")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def random_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(n_words)
    ]


def random_text(seed: int, n_words: int) -> str:
    return " ".join(random_words(seed, n_words))


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    return " ".join(
        word if position in positions else original
        for position, original in enumerate(text.split(" "))
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
