"""Align passages between two documents from their shared seeds, using collinear chaining and then edit distance.

An anchor is a pair of word positions, in a document and in its source, at which the same seed starts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Container, Iterator, Sequence
from itertools import pairwise, product
from typing import NamedTuple

Anchor = tuple[int, int]

# Limits on the edits tried without a score improvement before extension stops, and on the edits used to bridge a gap.
_EXTENSION_PATIENCE = 6
_MAX_GAP_EDITS = 24
# Penalty per edit, in aligned words: an edit at the end of a passage is offset by three matching words after it.
_EDIT_COST = 3
# Prune diagonals more than this many words behind the best one, to avoid quadratic time on long alignments.
_MAX_LAG = 2 * _EXTENSION_PATIENCE


class Match(NamedTuple):
    """The document span ``[start, end)``, aligned to a source span with ``edits`` single-word edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


def chain_anchors(anchors: Sequence[Anchor], reward: int) -> list[list[Anchor]]:
    """Split anchors into chains whose positions increase in both documents, highest-scoring chain first.

    A chain scores ``reward`` per anchor, minus one per word that it advances in either document. This gap cost
    decomposes into one term per anchor, so the best predecessor is a prefix maximum over source positions,
    which a Fenwick tree gives in logarithmic time (Abouelhoda and Ohlebusch, 2005, "Chaining Algorithms for Multiple
    Genome Comparison").
    """
    anchors = sorted(anchors, key=lambda anchor: (anchor[0], -anchor[1]))
    source_positions = sorted({source_position for _, source_position in anchors})
    tree = [(0, -1)] * (len(source_positions) + 1)
    scores, predecessors = [], []
    for index, (position, source_position) in enumerate(anchors):
        best = (position + source_position, -1)
        rank = bisect_left(source_positions, source_position)
        node = rank
        while node:
            best = max(best, tree[node])
            node &= node - 1
        scores.append(best[0] - position - source_position + reward)
        predecessors.append(best[1])
        node, entry = rank + 1, (best[0] + reward, index)
        while node < len(tree):
            tree[node] = max(tree[node], entry)
            node += node & -node

    chains, visited = [], {-1}
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def _iter_wavefronts(
    words: Sequence[int], source: Sequence[int]
) -> Iterator[dict[int, int]]:
    """Yield the furthest offset in ``words`` that a prefix alignment reaches per diagonal, for 0, 1, 2, ... edits."""
    front = {0: 0}
    size = len(words)
    source_size = len(source)
    while front:
        for diagonal, offset in front.items():
            limit = min(size, source_size - diagonal)
            while offset < limit and words[offset] == source[offset + diagonal]:
                offset += 1
            front[diagonal] = offset
        yield front
        previous_front, front = front, {}
        for diagonal, offset in previous_front.items():
            for next_diag, next_offset in (
                (diagonal, offset + 1),
                (diagonal - 1, offset + 1),
                (diagonal + 1, offset),
            ):
                if (
                    front.get(next_diag, -1) < next_offset <= size
                    and next_offset + next_diag <= source_size
                ):
                    front[next_diag] = next_offset


def edit_distance(
    words: Sequence[int], source: Sequence[int], max_edits: int
) -> int | None:
    """Return the word-level Levenshtein distance, or None if it exceeds ``max_edits``."""
    for edits, front in zip(
        range(max_edits + 1), _iter_wavefronts(words, source), strict=False
    ):
        if front.get(len(source) - len(words)) == len(words):
            return edits
    return None


def _remaining_edit_budget(num_words: int, edits: int, error_rate: float) -> int:
    return int(error_rate * num_words + 1e-9) - edits


def _find_best_extension(
    words: Sequence[int], source: Sequence[int], match: Match, error_rate: float
) -> tuple[int, int, int]:
    """Return the length, source length and edits of the best prefix alignment within the edit budget of ``match``."""
    best, best_score = (0, 0, 0), 0
    for edits, front in enumerate(_iter_wavefronts(words, source)):
        num_aligned, diagonal = max(
            (offset + min(diagonal, 0), diagonal) for diagonal, offset in front.items()
        )
        offset, score = front[diagonal], num_aligned - _EDIT_COST * edits
        if score > best_score and edits <= _remaining_edit_budget(
            match.end - match.start + offset, match.edits, error_rate
        ):
            best = (offset, offset + diagonal, edits)
            best_score = score
        if edits - best[2] >= _EXTENSION_PATIENCE:
            break
        for lagging_diag in [
            diag
            for diag, offset in front.items()
            if offset + min(diag, 0) < num_aligned - _MAX_LAG
        ]:
            del front[lagging_diag]
    return best


def _extend_forward(
    words: memoryview, source: memoryview, match: Match, error_rate: float
) -> Match:
    right, source_right, edits = _find_best_extension(
        words[match.end :], source[match.source_end :], match, error_rate
    )
    return match._replace(
        end=match.end + right,
        source_end=match.source_end + source_right,
        edits=match.edits + edits,
    )


def _extend_backward(
    gap: memoryview, source_gap: memoryview, match: Match, error_rate: float
) -> Match:
    left, source_left, edits = _find_best_extension(
        gap[::-1], source_gap[::-1], match, error_rate
    )
    start = match.start - left
    source_start = match.source_start - source_left
    return match._replace(
        start=start, source_start=source_start, edits=match.edits + edits
    )


def find_exact_runs(
    words: memoryview, source: memoryview, chain: Sequence[Anchor]
) -> Iterator[Match]:
    """Yield the maximal exact matches that contain the chain's anchors."""
    run = Match(0, 0, 0, 0, 0)
    for position, source_position in chain:
        if (
            position < run.end
            and position - source_position == run.start - run.source_start
        ):
            continue
        if right := next(_iter_wavefronts(words[position:], source[source_position:]))[
            0
        ]:
            left = next(
                _iter_wavefronts(words[:position][::-1], source[:source_position][::-1])
            )[0]
            run = Match(
                position - left,
                position + right,
                source_position - left,
                source_position + right,
                0,
            )
            yield run


def align_chain(
    words: memoryview, source: memoryview, chain: Sequence[Anchor], error_rate: float
) -> list[Match]:
    """Return the matches along a chain, each with at most ``error_rate`` edits per word.

    Each match is extended from an anchor in both directions while its score improves. The gap to the next anchor is
    then aligned end to end; if that exceeds the edit budget, a new match starts at that anchor.
    """
    matches = [Match(0, 0, 0, 0, 0)]
    for position, source_position in chain:
        last = matches[-1]
        if not (
            last.end <= position < len(words)
            and last.source_end <= source_position < len(source)
        ):
            continue
        gap = words[last.end : position]
        source_gap = source[last.source_end : source_position]
        max_edits = min(
            _remaining_edit_budget(position - last.start, last.edits, error_rate),
            _MAX_GAP_EDITS,
        )
        if (
            last.end
            and (edits := edit_distance(gap, source_gap, max_edits)) is not None
        ):
            bridged = last._replace(
                end=position, source_end=source_position, edits=last.edits + edits
            )
            matches[-1] = _extend_forward(words, source, bridged, error_rate)
        else:
            seed = Match(position, position, source_position, source_position, 0)
            extended = _extend_forward(words, source, seed, error_rate)
            matches.append(_extend_backward(gap, source_gap, extended, error_rate))
    return matches[1:]


def _iter_candidate_ends(
    words: memoryview, source: memoryview, max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the length, source length and edits of the longest prefix alignments whose suffixes all match >= 50%."""
    best_score = 0
    for edits, front in zip(
        range(max_edits + 1), _iter_wavefronts(words, source), strict=False
    ):
        scores = {
            diag: offset + max(diag, 0) - 2 * edits for diag, offset in front.items()
        }
        if ends := [
            (offset, offset + diag, edits)
            for diag, offset in front.items()
            if scores[diag] >= best_score
        ]:
            yield max(ends, key=lambda end: end[0])
        best_score = max(best_score, *scores.values())


def find_longest_match(
    words: memoryview,
    source: memoryview,
    source_bigrams: Container,
    run: Match,
    min_words: int,
    error_rate: float,
) -> Match | None:
    """Return the longest match of at least ``min_words`` words around an exact run, or None if there is none.

    All pairs of endpoints are tried, so edits may cluster as long as the overall match stays within ``error_rate``.
    Searching up to twice ``min_words`` is sufficient, since any longer match contains such a span within the rate.
    """
    max_words = 2 * min_words
    # An edit changes at most two bigrams, so counting shared bigrams rejects most short repeats without aligning.
    window = words[max(run.start - max_words, 0) : run.end + max_words]
    if (
        sum(map(source_bigrams.__contains__, pairwise(window)))
        < int((1 - 2 * error_rate) * min_words) - 1
    ):
        return None
    max_edits = _remaining_edit_budget(max_words, 0, error_rate)
    matches = []
    starts = _iter_candidate_ends(
        words[: run.start][::-1], source[: run.source_start][::-1], max_edits
    )
    ends = _iter_candidate_ends(words[run.end :], source[run.source_end :], max_edits)
    for (left, source_left, left_edits), (right, source_right, right_edits) in product(
        starts, ends
    ):
        start = run.start - left
        end = run.end + right
        edits = left_edits + right_edits
        if (
            end - start >= min_words
            and _remaining_edit_budget(end - start, edits, error_rate) >= 0
        ):
            matches.append(
                Match(
                    start,
                    end,
                    run.source_start - source_left,
                    run.source_end + source_right,
                    edits,
                )
            )
    return max(
        matches, key=lambda match: (match.end - match.start, -match.edits), default=None
    )
