"""Helpers for building small test corpora. All texts, names, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = """
    row part Size shard score spans node path epoch rank result identity text_hash passages sources draw place n_words
    length odd.name
""".split()
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouü"]
_FUNCTION_WORDS = ["the", "the", "a", "of", "and", "is", "to", "was"]


def random_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate a random mix of synthetic words and function words."""
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(num_words)
    ]


def random_sentence(rng: random.Random, num_words: int) -> str:
    """Generate a capitalized sentence of random words."""
    return " ".join(random_words(rng, num_words)).capitalize() + "."


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    edited = list(words)
    for _ in range(num_edits):
        index, (num_removed, num_added) = rng.randrange(len(edited)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        edited[index : index + num_removed] = [f"x{rng.randrange(10**9)}"] * num_added
    return edited


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    rows_with_defaults = [
        (*row, "en", "src1")[:4] if len(row) == 2 else row for row in rows
    ]
    fields = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    table = pa.Table.from_struct_array(pa.array(rows_with_defaults, pa.struct(fields)))
    return (
        spark.createDataFrame(table)
        .withColumn("n_chars", length("text").cast("long"))
        .repartition(num_partitions)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and ids, and extreme ids."""
    rng = random.Random(7)
    duplicate_text = random_sentence(rng, 80)
    null_id_text = random_sentence(rng, 70)
    return [
        (1, None, None, None),
        (2, "", "en", "src1"),
        (3, " \t\n\r\x0b\x0c ", "en", None),
        (4, "one", None, "src2"),
        (5, duplicate_text, "de", "src2"),
        (5, duplicate_text, "de", "src2"),
        (6, duplicate_text, "de", "src2"),
        (7, random_sentence(rng, 60), "en", "src1"),
        (7, random_sentence(rng, 65), "en", "src1"),
        (None, null_id_text, "fr", "src4"),
        (None, null_id_text, "fr", "src4"),
        (None, None, "fr", "src4"),
        (8, "\n".join(random_sentence(rng, 30) for _ in range(6000)), "en", "src1"),
        (9, "9" * 20_000 + " " + "z" * 20_000, "en", "src7"),
        (
            10,
            "Ünï\u00a0cödé 😀 İstanbul\u2028漢字。<|endoftext|> \x00 a\x1cb",
            "xx",
            "src7",
        ),
        (-(2**63), random_sentence(rng, 55), "es", "src0"),
        (2**63 - 1, random_sentence(rng, 55), "es", "src0"),
    ]


def assert_passed_through(result_df: DataFrame, *output_columns: str) -> None:
    """Assert that column names are unique and conflicting columns other than ``output_columns`` are unchanged."""
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    passthrough_columns = [
        f"`{name}`"
        for name in CONFLICTING_COLUMNS
        if name.lower() not in output_columns
    ]
    assert [
        set(row) for row in result_df.select(*passthrough_columns).distinct().collect()
    ] == [{"mine"}]


def reference_connected_components(
    nodes: dict[int, Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using brute-force pairwise comparison."""
    components = {node_id: {node_id} for node_id in nodes}
    for left, right in combinations(nodes, 2):
        if components[left] is not components[right] and has_edge(
            nodes[left], nodes[right]
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node_id: min(component) for node_id, component in components.items()}


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
