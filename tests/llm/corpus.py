"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from chalkline.operators.frames import create_run_summary

_SYLLABLES = "ba co di fe gu ha ji ko lu me no pa qui ro su te vo wa".split()
_STOP_WORDS = "the of and to in is that with".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "?!",
    "\x00\x1f\x85\xa0\u2028",
    "İSTANBUL ǅ ß 😀 漢字かな",
    "y" * 100_000,
    "long text " * 30_000,
]


def word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        rng.choice(_STOP_WORDS) if rng.random() < 0.3 else word(rng)
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = word(rng)
    return " ".join(words)


def generate_duplicate_clusters(rng: random.Random) -> list[str]:
    """Generate unrelated texts, exact and near duplicates, a chain of edits, and texts sharing a prefix."""
    base = generate_text(rng, 120)
    prefix = generate_text(rng, 60)
    chain = [generate_text(rng, 100)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        *(generate_text(rng, rng.randint(1, 80)) for _ in range(30)),
        *[base] * 10,
        base.upper(),
        *(apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(70)),
        *chain,
        *(f"{prefix} {generate_text(rng, rng.randint(1, 30))}" for _ in range(40)),
    ]
    rng.shuffle(texts)
    return texts


def frame(spark, rows, schema: str = "doc_id long, text string"):
    """Create a two-partition DataFrame without starting Python workers."""
    return create_run_summary(spark, list(rows), schema).coalesce(2)


def with_conflicting_columns(df, *names: str):
    """Add columns whose names collide with those an operator uses."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))


def brute_force_components(
    sets: dict[int, set], numerator: int = 4, denominator: int = 5
) -> dict[int, int]:
    """Compute connected components of the Jaccard similarity graph by brute force."""
    components = {key: key for key in sets}
    for left_id, right_id in brute_force_similar_pairs(sets, numerator, denominator):
        low, high = sorted((components[left_id], components[right_id]))
        components = {
            key: low if value == high else value for key, value in components.items()
        }
    return components


def brute_force_similar_pairs(
    sets: dict[int, set], numerator: int = 4, denominator: int = 5
) -> list[tuple[int, int]]:
    return [
        (left_id, right_id)
        for left_id, a in sets.items()
        for right_id, b in sets.items()
        if left_id < right_id
        and a & b
        and denominator * len(a & b) >= numerator * len(a | b)
    ]


def read_column_by_id(sf_dir: str, table_name: str, column: str) -> dict:
    """Read one column of an input table into a dict keyed by the table's first column."""
    table = pq.read_table(Path(sf_dir) / f"{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))
