"""Tests for summing batch rows by term and reindexing term IDs."""

import sys
from functools import partial

import numpy as np
import pytest

from claimsift.models.examples import Examples, sum_by_group


def test_sum_by_group_avoids_pass_per_occurrence_for_skewed_terms():
    index_calls = []

    class SpyArray(np.ndarray):
        def __getitem__(self, index):
            index_calls.append(index)
            return np.asarray(self)[index]

    # Mimic tagged text, where every other token is one of three tags.
    groups = np.column_stack([3 + np.arange(900) % 450, np.arange(900) % 3]).ravel()
    values = np.random.default_rng(0).normal(size=(len(groups), 256)).astype(np.float32)
    expected = np.zeros((453, 256), np.float32)
    np.add.at(expected, groups, values)
    np.testing.assert_array_equal(
        sum_by_group(values.view(SpyArray), groups, 453), expected
    )
    assert len(index_calls) <= 5


def count_executed_lines(func) -> int:
    """Call func and return the number of Python lines executed."""
    events, previous_trace = [], sys.gettrace()

    def trace(frame, event, arg):
        events.append(event)
        return trace

    sys.settrace(trace)
    try:
        func()
    finally:
        sys.settrace(previous_trace)
    return events.count("line")


def test_sum_by_group_avoids_pass_per_distinct_term_frequency():
    values = np.random.default_rng(0).normal(size=(820, 128)).astype(np.float32)
    skewed = np.repeat(np.arange(40), np.arange(1, 41))
    distinct = np.arange(820)
    expected = np.zeros((820, 128), np.float32)
    np.add.at(expected, skewed, values)
    np.testing.assert_array_equal(sum_by_group(values, skewed, 820), expected)
    num_lines, baseline = (
        count_executed_lines(partial(sum_by_group, values, ids, 820))
        for ids in (skewed, distinct)
    )
    assert num_lines < baseline + 40


@pytest.mark.parametrize(
    "selections", [[[4, 0], [], [1], [2, 3, 5], [0]], [[1], []], [[]], []]
)
def test_compact_batches_matches_per_batch_compaction_with_at_most_one_sort(
    selections, monkeypatch
):
    terms = np.array([7, 3, 7, 2**31 - 1, 0, 3, 3, 9, 7, 0], np.int32)
    examples = Examples(
        np.array([3, 0, 1, 4, 2, 0]), terms, np.arange(6), {"weights": np.arange(10.0)}
    )
    selections, unique_calls, real_unique = (
        [np.array(rows, int) for rows in selections],
        [],
        np.unique,
    )
    expected = [
        (rows, vars(batch))
        for rows, batch in map(Examples.compact, examples.batches(selections))
    ]
    monkeypatch.setattr(
        np,
        "unique",
        lambda keys, **kwargs: unique_calls.append(keys) or real_unique(keys, **kwargs),
    )
    np.testing.assert_equal(
        [(rows, vars(batch)) for rows, batch in examples.compact_batches(selections)],
        expected,
    )
    assert len(unique_calls) <= 1
