"""Tests that lookups return the same rows with a full broadcast, a partial broadcast or no broadcast."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import (
    array,
    explode_outer,
    lit,
    repeat,
    spark_partition_id,
    struct,
)

from claimsift.operators.lookup import Lookup

TABLE = {f"w{i}": None if i == 1 else f"v{i}" for i in range(300)}


def make_docs() -> dict[int, list[str]]:
    rng = random.Random(0)
    # Two hot keys, one in the lookup table and one missing from it, each make up about a third of all tokens.
    words = ["w0"] * 400 + ["stranger"] * 400 + [f"w{i}" for i in range(400)]
    return {
        doc_id: rng.choices(words, k=rng.choice([0, 0, 5, 30])) for doc_id in range(600)
    }


DOCS = make_docs()


@pytest.fixture(params=[1 << 20, 2000, 0], ids=["whole", "frequent keys", "nothing"])
def lookup(request, spark, set_broadcast_budget):
    set_broadcast_budget(request.param)
    lookup = Lookup.of(
        spark.createDataFrame(list(TABLE.items()), "term string, value string"), "term"
    )
    assert lookup.rows == len(TABLE) and lookup.fits == (request.param > 2000)
    return lookup


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(list(DOCS.items()), "id long, tokens array<string>")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join(lookup, docs, how):
    joined_df = lookup.join(
        docs.select("id", explode_outer("tokens").alias("term")), how
    )
    rows = [
        (term, doc_id, TABLE.get(term))
        for doc_id, tokens in DOCS.items()
        for term in tokens or [None]
    ]
    assert Counter(map(tuple, joined_df.collect())) == Counter(
        row for row in rows if how == "left" or row[0] in TABLE
    )


def test_translate(lookup, docs):
    translated_df = lookup.translate(
        lookup.translate(docs, "tokens", "filled", default="?"),
        "tokens",
        "kept",
        keep_unknown=True,
    )
    assert {row.id: (row.filled, row.kept) for row in translated_df.collect()} == {
        doc_id: (
            [TABLE.get(term, "?") for term in tokens],
            [TABLE.get(term, term) for term in tokens],
        )
        for doc_id, tokens in DOCS.items()
    }


def test_count_known(lookup, docs):
    assert {
        row.id: set(map(tuple, row.known))
        for row in lookup.count_known(docs, "tokens", "known").collect()
    } == {
        doc_id: {
            (term, TABLE[term], count)
            for term, count in Counter(tokens).items()
            if term in TABLE
        }
        for doc_id, tokens in DOCS.items()
    }


@pytest.mark.parametrize("hot_key", ["'7'", "'not in the table'", "NULL"])
def test_hot_key_does_not_cause_partition_skew(spark, set_broadcast_budget, hot_key):
    set_broadcast_budget(2000)
    lookup = Lookup.of(
        spark.range(50_000).selectExpr("string(id) AS term", "id AS value"), "term"
    )
    skewed_df = spark.range(0, 900_000, numPartitions=9).selectExpr(
        "md5(string(id))", f"if(id % 3 = 0, {hot_key}, string(id)) AS term"
    )
    partition_ids = (
        lookup.join(skewed_df)
        .select(spark_partition_id(), "*")
        .toArrow()
        .column(0)
        .to_numpy()
    )
    assert len(partition_ids) == 900_000 and np.bincount(partition_ids).max() < 200_000


def test_size_estimate_includes_nested_strings(spark):
    nested_df = spark.range(10).select(
        "id", array(struct(repeat(lit("é"), 500))).alias("nested")
    )
    assert 10_000 < Lookup.of(nested_df, "id").bytes < 11_000
