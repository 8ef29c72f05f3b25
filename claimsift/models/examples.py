"""NumPy representation of the examples processed by a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Complex addition is component-wise, so a complex view sums two adjacent floats in one operation.
_COMPLEX_DTYPES = {
    np.dtype(np.float32): np.complex64,
    np.dtype(np.float64): np.complex128,
}
# Sized so that a chunk of values and their output indices fit in the CPU cache.
_SUM_CHUNK_SIZE = 1 << 15


@dataclass(frozen=True)
class Examples:
    """Flattened ragged lists of term IDs, with one label per list and optional per-term values."""

    lengths: np.ndarray
    terms: np.ndarray
    labels: np.ndarray
    per_term: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def from_arrow(
        cls, rows: pa.Table, labels: str | None = None, per_term: tuple[str, ...] = ()
    ) -> Examples:
        """Read the list column ``term_ids``, the class indices in ``labels`` and the list columns ``per_term``."""
        return cls(
            pc.list_value_length(rows["term_ids"])
            .fill_null(0)
            .to_numpy()
            .astype(np.int64),
            pc.list_flatten(rows["term_ids"]).to_numpy(),
            rows[labels].to_numpy() if labels else np.zeros(len(rows), np.int32),
            {name: pc.list_flatten(rows[name]).to_numpy() for name in per_term},
        )

    def __len__(self) -> int:
        return len(self.lengths)

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each example in ``terms``."""
        return np.cumsum(self.lengths) - self.lengths

    @property
    def owners(self) -> np.ndarray:
        """The example index for each entry of ``terms``."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def batches(self, batch_indices: list[np.ndarray]) -> Iterator[Examples]:
        """Yield one batch for each array of example indices."""
        starts = self.starts
        for rows in batch_indices:
            lengths = self.lengths[rows]
            token_indices = np.arange(lengths.sum()) + np.repeat(
                starts[rows] - (np.cumsum(lengths) - lengths), lengths
            )
            per_term = {
                name: values[token_indices] for name, values in self.per_term.items()
            }
            yield Examples(
                lengths, self.terms[token_indices], self.labels[rows], per_term
            )

    def compact(self) -> tuple[np.ndarray, Examples]:
        """Return the unique term IDs and the examples with their terms remapped to indices into that array."""
        unique_ids, inverse = np.unique(self.terms, return_inverse=True)
        return unique_ids, replace(self, terms=inverse)

    def compact_batches(
        self, batch_indices: list[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, Examples]]:
        """Yield the :meth:`compact` form of each batch from :meth:`batches`, using a single sort for all batches."""
        if not batch_indices:
            return
        (selected,), batch_ids = self.batches(
            [np.concatenate(batch_indices)]
        ), np.arange(len(batch_indices) + 1)
        row_offsets = np.cumsum([0, *map(len, batch_indices)])
        token_offsets = np.append(0, np.cumsum(selected.lengths))[row_offsets]
        stride = int(selected.terms.max(initial=0)) + 1
        keys = (
            np.repeat(batch_ids[:-1] * stride, np.diff(token_offsets)) + selected.terms
        )
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        term_offsets = np.searchsorted(unique_keys, batch_ids * stride)
        terms = unique_keys % stride
        slices = (
            starmap(slice, pairwise(bounds.tolist()))
            for bounds in (row_offsets, token_offsets, term_offsets)
        )
        for row_slice, token_slice, term_slice in zip(*slices, strict=True):
            local_ids = inverse[token_slice] - term_slice.start
            per_term = {
                name: values[token_slice] for name, values in selected.per_term.items()
            }
            yield terms[term_slice], Examples(
                selected.lengths[row_slice],
                local_ids,
                selected.labels[row_slice],
                per_term,
            )

    def pieces(self, target_tokens: int) -> Iterable[Examples]:
        """Split the examples into consecutive chunks of about ``target_tokens`` tokens."""
        if len(self.terms) < target_tokens:
            return [self]
        return self.batches(
            split_by_tokens(np.arange(len(self)), self.lengths, target_tokens)
        )


def split_by_tokens(
    indices: np.ndarray, lengths: np.ndarray, target_tokens: int
) -> list[np.ndarray]:
    """Split example indices into consecutive chunks of about ``target_tokens`` tokens, keeping each example whole."""
    return np.split(
        indices,
        np.flatnonzero(np.diff(np.cumsum(lengths[indices]) // target_tokens)) + 1,
    )


def sum_by_group(values: np.ndarray, groups: np.ndarray, size: int) -> np.ndarray:
    """Sum matrix rows by group ID, accumulating in row order.

    Most terms occur once per batch, so the first row of each group is copied and only the remaining rows are added.
    """
    if not len(values):
        return np.zeros((size, values.shape[1]), values.dtype)
    values, rows, first_rows = (
        np.ascontiguousarray(values),
        np.arange(len(values)),
        np.full(size, len(values)),
    )
    np.minimum.at(first_rows, groups, rows)
    sums = values.take(first_rows, 0, mode="clip")
    remaining_rows = (first_rows[groups] != rows).nonzero()[0]
    sums[first_rows == len(values)] = 0
    dtype = (
        values.dtype
        if values.shape[1] % 2
        else _COMPLEX_DTYPES.get(values.dtype, values.dtype)
    )
    sums_view = sums.view(dtype)
    rows_per_chunk = max(_SUM_CHUNK_SIZE // values.shape[1], 1)
    for start in range(0, len(remaining_rows), rows_per_chunk):
        chunk_rows = remaining_rows[start : start + rows_per_chunk]
        flat_indices = groups[chunk_rows, None] * sums_view.shape[1] + np.arange(
            sums_view.shape[1]
        )
        np.add.at(
            sums_view.ravel(),
            flat_indices.ravel(),
            values.take(chunk_rows, 0).view(dtype).ravel(),
        )
    return sums
