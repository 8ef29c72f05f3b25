"""Deterministic splits and samples with exact sizes.

Each operator derives a sort key from the row ids, finds the keys at the split boundaries, and assigns rows by
comparing their key with those boundaries. The rows themselves are neither sorted nor shuffled, so class skew adds
no extra cost. Ids must be unique within a class.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from claimsift.operators.ranking import (
    RankFinder,
    RowOrder,
    Stratum,
    in_stratum,
    with_position,
)

# Default seeds for the three-way, holdout and stratified splits and for undersampling.
THREE_WAY_SEED = 2022
HOLDOUT_SEED = 1024
STRATIFIED_SEED = 42
UNDERSAMPLE_SEED = 1234

Sizes = Mapping[Stratum, int]
Plan = Mapping[Stratum, Mapping[Any, int]]


def _to_fraction(value: float) -> Fraction:
    """Convert a value in [0, 1] to an exact fraction, avoiding floating-point error (0.2 of 15 rows is exactly 3)."""
    if not 0 <= value <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {value}")
    return Fraction(str(value))


def _cut(
    rows: DataFrame,
    order: RowOrder,
    planner: Callable[[Sizes], Plan],
    rest: Any,
    strata: Sequence[str] = (),
    output: str = "split",
) -> DataFrame:
    """Divide each stratum into consecutive splits named and sized by ``planner``; label remaining rows ``rest``."""
    finder = RankFinder(rows, order, strata)
    boundaries = [
        (stratum, end_rank, name)
        for stratum, split_sizes in planner(finder.sizes).items()
        for name, end_rank in zip(
            split_sizes, accumulate(split_sizes.values()), strict=True
        )
        if split_sizes[name] > 0
    ]
    boundary_keys = finder.keys_at(
        (stratum, end_rank) for stratum, end_rank, _ in boundaries
    )
    stratum_filters = {stratum: in_stratum(strata, stratum) for stratum in finder.sizes}
    sort_key = col("_order")
    split_exprs = [
        when(
            stratum_filters[stratum] & (sort_key <= boundary_keys[stratum, end_rank]),
            name,
        )
        for stratum, end_rank, name in boundaries
    ]
    return (
        rows.withColumn("_order", order.key)
        .withColumn(output, coalesce(*split_exprs, lit(rest)))
        .drop("_order")
    )


def _per_stratum_planner(
    get_split_sizes: Callable[[int], Mapping[Any, int]],
) -> Callable[[Sizes], Plan]:
    return lambda sizes: {
        stratum: get_split_sizes(size) for stratum, size in sizes.items()
    }


def split_three_way(
    rows: DataFrame,
    id_column: str = "id",
    seed: int = THREE_WAY_SEED,
    train: float = 0.8,
    dev: float = 0.1,
) -> DataFrame:
    """Add ``split`` in seeded order: ``train`` and ``dev`` get their fractions, rounded down, and ``test`` the rest."""
    if _to_fraction(train) + _to_fraction(dev) > 1:
        raise ValueError("train and dev together exceed the whole table")
    planner = _per_stratum_planner(
        lambda n: {
            "train": math.floor(n * _to_fraction(train)),
            "dev": math.floor(n * _to_fraction(dev)),
        }
    )
    return _cut(rows, RowOrder.shuffled(id_column, seed), planner, rest="test")


def split_holdout(
    rows: DataFrame, id_column: str = "id", seed: int = HOLDOUT_SEED, test: float = 0.2
) -> DataFrame:
    """Add ``split`` in seeded order: the last ``test`` fraction, rounded up, is ``test`` and the rest is ``train``."""
    planner = _per_stratum_planner(
        lambda n: {"train": n - math.ceil(n * _to_fraction(test))}
    )
    return _cut(rows, RowOrder.shuffled(id_column, seed), planner, rest="test")


def assign_folds(
    rows: DataFrame, num_folds: int, id_column: str = "id", seed: int = HOLDOUT_SEED
) -> DataFrame:
    """Add ``fold`` (1 to ``num_folds``), assigned round-robin in the seeded order of :func:`split_holdout`."""
    keyed_df = rows.withColumn("_order", RowOrder.shuffled(id_column, seed).key)
    numbered_df = with_position(keyed_df, ["_order", id_column], output="fold").drop(
        "_order"
    )
    return numbered_df.withColumn("fold", (col("fold") % num_folds + 1).cast("int"))


def split_ordered(
    rows: DataFrame, id_column: str = "id", train: float = 0.8
) -> DataFrame:
    """Add ``split`` in ascending id order: the first ``train`` fraction is ``train`` and the rest is ``test``."""
    planner = _per_stratum_planner(lambda n: {"train": round(n * _to_fraction(train))})
    return _cut(rows, RowOrder.ascending(id_column), planner, rest="test")


def apportion(sizes: Mapping[Any, int], fraction: float) -> dict[Any, int]:
    """Allocate ``fraction`` of all rows, rounded up, to classes by largest remainder, breaking ties by class key."""
    total = sum(sizes.values())
    if total == 0:
        return dict.fromkeys(sizes, 0)
    sample_size = math.ceil(total * _to_fraction(fraction))
    quotas = {key: sample_size * size // total for key, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda key: (-(sample_size * sizes[key] % total), key is None, key)
    )
    for key in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[key] += 1
    return quotas


def split_stratified(
    rows: DataFrame,
    id_column: str = "id",
    label: str = "label",
    seed: int = STRATIFIED_SEED,
    test: float = 0.2,
    valid: float = 0.2,
    within: Sequence[str] = (),
    balanced: bool = False,
) -> DataFrame:
    """Add a stratified ``split``: a ``test`` fraction of all rows, ``valid`` of the remainder, and the rest ``train``.

    Each ``within`` group is split independently. With ``balanced``, every class is first undersampled to the size of
    the smallest class, and the excluded rows are labeled ``unused``.
    """

    def plan_splits(sizes: Sizes) -> Plan:
        sizes_by_group = defaultdict(dict)
        split_sizes = {}
        for (*group, name), size in sizes.items():
            sizes_by_group[tuple(group)][name] = size
        for group, class_sizes in sizes_by_group.items():
            sample_sizes = (
                dict.fromkeys(class_sizes, min(class_sizes.values()))
                if balanced
                else class_sizes
            )
            test_sizes = apportion(sample_sizes, test)
            valid_sizes = apportion(
                {name: size - test_sizes[name] for name, size in sample_sizes.items()},
                valid,
            )
            for name, size in sample_sizes.items():
                train_size = size - test_sizes[name] - valid_sizes[name]
                split_sizes[*group, name] = {
                    "train": train_size,
                    "valid": valid_sizes[name],
                    "test": test_sizes[name],
                }
        return split_sizes

    return _cut(
        rows,
        RowOrder.hashed(id_column, seed),
        plan_splits,
        rest="unused",
        strata=[*within, label],
    )


def undersample(
    rows: DataFrame,
    cap: int | None = None,
    id_column: str = "id",
    label: str = "label",
    seed: int = UNDERSAMPLE_SEED,
) -> DataFrame:
    """Flag a seeded sample of up to ``cap`` rows per class in ``kept``. ``cap`` defaults to the smallest class size."""
    if cap is not None and cap < 0:
        raise ValueError("The cap must not be negative")

    def plan_samples(sizes: Sizes) -> Plan:
        limit = min(sizes.values(), default=0) if cap is None else cap
        return {stratum: {True: min(size, limit)} for stratum, size in sizes.items()}

    return _cut(
        rows,
        RowOrder.shuffled(id_column, seed),
        plan_samples,
        rest=False,
        strata=[label],
        output="kept",
    )
