"""Test chaining and alignment against quadratic references, and passage deduplication against a full n-gram index."""

from __future__ import annotations

import random
from array import array
from collections import Counter
from collections.abc import Container
from itertools import pairwise, product

import pytest

from claimsift.llm import jobs, seeds
from claimsift.llm.alignment import align_chain, chain_anchors, edit_distance
from claimsift.llm.packets import unpack
from claimsift.llm.passages import remove_repeated_passages
from claimsift.llm.seeds import ANCHOR_TYPE, RepeatConfig, find_anchors
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    split_words,
    random_words,
)


def reference_edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def find_exact_repeats(
    texts: dict[int, list[str]], length: int = 50
) -> dict[int, set[int]]:
    """Return each document's word positions covered by a ``length``-word n-gram that also occurs under a smaller ID."""
    first_seen = {}
    repeated = {doc_id: set() for doc_id in texts}
    for doc_id in sorted(texts):
        for start in range(len(texts[doc_id]) - length + 1):
            if (
                first_seen.setdefault(
                    hash(tuple(texts[doc_id][start : start + length])), doc_id
                )
                < doc_id
            ):
                repeated[doc_id].update(range(start, start + length))
    return repeated


def assert_sound_and_complete(rows: list, texts: dict[int, str]) -> None:
    """Assert that reported passages match their sources, exactly those words are removed, and no exact repeat is missed."""
    lowercase_words = {
        doc_id: split_words(text.lower()) for doc_id, text in texts.items()
    }
    repeated = find_exact_repeats(lowercase_words)
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        removed = set()
        for passage in row.passages:
            words = lowercase_words[row.doc_id][passage.first_word :][: passage.n_words]
            source_words = lowercase_words[passage.source_id][
                passage.source_first_word :
            ][: passage.source_n_words]
            assert (
                split_words(texts[row.doc_id][passage.start : passage.end].lower())
                == words
            )
            assert (
                passage.source_id < row.doc_id
                and len(words) >= 50
                and passage.edits <= 0.2 * len(words)
            )
            assert edit_distance(words, source_words, passage.edits) is not None
            removed.update(
                range(passage.first_word, passage.first_word + passage.n_words)
            )
        assert repeated[row.doc_id] <= removed and row.n_removed_words == len(removed)
        original_words = split_words(texts[row.doc_id])
        assert split_words(row.text) == [
            word for i, word in enumerate(original_words) if i not in removed
        ]


def run_passage_dedup(spark, texts: list[list[str]], partitions: int = 3) -> list:
    texts_by_id = dict(enumerate(" ".join(text) for text in texts))
    rows = (
        remove_repeated_passages(documents(spark, texts_by_id.items(), partitions))
        .orderBy("doc_id")
        .collect()
    )
    assert_sound_and_complete(rows, texts_by_id)
    return rows


def substitute_words(text: list[str], places: Container[int]) -> list[str]:
    """Return a copy of ``text`` with synthetic words substituted at the indices in ``places``."""
    return [f"{word}{i}" if i in places else word for i, word in enumerate(text)]


def collect_anchors(spark, texts: list[list[str]]) -> list[tuple]:
    docs = documents(spark, enumerate(map(" ".join, texts))).select("doc_id", "text")
    return sorted(
        unpack(
            find_anchors(docs, RepeatConfig())[0].toArrow()["packet"], ANCHOR_TYPE
        ).tolist()
    )


def make_zero_heavy_tokens(rng: random.Random, count: int) -> list[str]:
    """Generate synthetic numeric tokens interspersed with long runs of zeros."""
    rows = (
        ["0"] * rng.randrange(5, 15) + [str(rng.random()) for _ in range(8)]
        for _ in range(count)
    )
    return [token for row in rows for token in row][:count]


def test_seed_joins_to_first_and_nearest_preceding_document(spark, monkeypatch):
    rng = random.Random(8)
    texts, seed_index, expected = (
        [rng.choices("abc", k=rng.randrange(40)) for _ in range(150)],
        {},
        [],
    )
    for doc_id, text in enumerate(texts):
        for position in range(len(text) - 3):
            first_positions = seed_index.setdefault(
                tuple(text[position : position + 4]), {}
            )
            first_positions.setdefault(doc_id, position)
            source_ids = {
                min(first_positions),
                max(first_positions.keys() - {doc_id}, default=doc_id),
            }
            expected += [
                (doc_id, 2 * position, source, position - first_positions[source])
                for source in source_ids
            ]
    anchors = collect_anchors(spark, texts)
    assert [row for row in anchors if row[1] % 2 == 0] == sorted(
        row for row in expected if row[2:] != (row[0], 0)
    )

    monkeypatch.setattr(seeds, "CROWD", 30)
    monkeypatch.setattr(seeds, "_CROWD_PROBE", 0.5)
    assert collect_anchors(spark, texts) == anchors


def test_anchor_count_scales_linearly_with_documents_sharing_a_line(spark):
    rng = random.Random(9)
    line = random_words(rng, 12)
    texts = [
        [*random_words(rng, 40), *line, *random_words(rng, 40)] for _ in range(1000)
    ]
    assert len(collect_anchors(spark, texts)) == pytest.approx(
        2 * len(collect_anchors(spark, texts[:500])), rel=0.05
    )


def test_anchor_count_scales_linearly_with_repetitive_text_length(spark):
    rng = random.Random(10)
    short, long = (
        [make_zero_heavy_tokens(rng, count) for _ in range(2)]
        for count in (10_000, 20_000)
    )
    assert len(collect_anchors(spark, long)) == pytest.approx(
        2 * len(collect_anchors(spark, short)), rel=0.05
    )
    assert not any(row.passages for row in run_passage_dedup(spark, long))


def test_recall_against_reference_by_length_and_edit_rate(spark, record_property):
    rng, cases = random.Random(11), []
    for length, percent in product([50, 60, 100, 200], [5, 10, 15, 20]):
        for _ in range(60):
            copy = random_words(rng, length)
            source = [
                *copy[:2],
                *apply_random_edits(rng, copy[2:-2], length * percent // 100),
                *copy[-2:],
            ]
            assert reference_edit_distance(copy, source) <= 0.2 * length
            cases.append(((length, percent), source, copy))
    # Include each source twice so that all of its seeds count as common seeds.
    rows = run_passage_dedup(
        spark,
        [
            [*random_words(rng, 80), *case[side], *random_words(rng, 80)]
            for side in (1, 1, 2)
            for case in cases
        ],
    )
    hits = Counter()
    for (bucket, _, copy), row in zip(cases, rows[-len(cases) :], strict=True):
        hits[bucket] += row.n_removed_words >= max(50, 0.8 * len(copy))
    record_property("recall", dict(hits))
    assert min(hits.values()) >= 0.9 * 60, hits


def test_best_chain_score_matches_quadratic_recurrence():
    rng = random.Random(0)
    for _ in range(200):
        anchors = sorted(
            {(rng.randrange(60), rng.randrange(60)) for _ in range(rng.randint(1, 40))}
        )
        scores = {}
        for x, y in anchors:
            scores[x, y] = 20 + max(
                [
                    0,
                    *(
                        s - (x - a) - (y - b)
                        for (a, b), s in scores.items()
                        if a < x and b < y
                    ),
                ]
            )
        chains = chain_anchors(rng.sample(anchors, len(anchors)), reward=20)
        assert 20 * len(chains[0]) - (sum(chains[0][-1]) - sum(chains[0][0])) == max(
            scores.values()
        )
        assert sorted(anchor for chain in chains for anchor in chain) == anchors
        assert all(
            a < x and b < y for chain in chains for (a, b), (x, y) in pairwise(chain)
        )


def test_edit_distance_matches_reference():
    rng = random.Random(1)
    for _ in range(2000):
        left, right = (rng.choices(range(3), k=rng.randrange(10)) for _ in range(2))
        expected = reference_edit_distance(left, right)
        assert edit_distance(left, right, 4) == (expected if expected <= 4 else None)


def test_chaining_bridges_insertion_that_extension_alone_cannot():
    source = memoryview(array("I", range(100)))
    copy = memoryview(array("I", [*range(70), *range(500, 512), *range(70, 100)]))
    assert list(map(tuple, align_chain(copy, source, [(5, 5)], 0.2))) == [
        (0, 70, 0, 70, 0)
    ]
    assert list(map(tuple, align_chain(copy, source, [(5, 5), (82, 70)], 0.2))) == [
        (0, 112, 0, 100, 12)
    ]


def test_minimum_passage_length_is_fifty_words(spark):
    rng = random.Random(2)
    long = random_words(rng, 50)
    short = random_words(rng, 49)

    def pad(passage: list[str], tag: str) -> list[str]:
        return [
            *(f"{tag}{i}" for i in range(30)),
            *passage,
            *(f"{i}{tag}" for i in range(30)),
        ]

    uppercased = [word.upper() for word in long]
    rows = run_passage_dedup(
        spark,
        [
            pad(long, "a"),
            pad(short, "b"),
            pad(uppercased, "c"),
            pad(short, "d"),
            long * 2,
        ],
    )
    assert [row.n_removed_words for row in rows] == [0, 0, 50, 0, 100]
    assert tuple(rows[2].passages[0])[2:] == (30, 50, 0, 30, 50, 0)


def test_detects_near_duplicates_of_common_passage_regardless_of_partitioning(spark):
    rng = random.Random(3)
    passage = random_words(rng, 150)
    texts = [
        [
            *random_words(rng, 60),
            *apply_random_edits(rng, passage, 12 * bool(doc_id)),
            *random_words(rng, 60),
        ]
        for doc_id in range(200)
    ]
    texts += [random_words(rng, 200) for _ in range(50)]
    rows = run_passage_dedup(spark, texts)
    assert rows == run_passage_dedup(spark, texts, partitions=7)
    assert sum(130 <= row.n_removed_words <= 165 for row in rows[1:200]) >= 195
    assert not any(row.passages for row in [rows[0], *rows[200:]])


def test_detects_passages_up_to_max_error_rate(spark):
    rng = random.Random(6)
    cases = [
        (60, range(5, 60, 10)),
        (50, range(2, 50, 5)),
        (50, range(3, 40, 4)),
        (50, range(20, 30)),
    ] * 10
    cases += [
        (size, rng.sample(range(size), edits))
        for size, edits in [(60, 6), (60, 9), (60, 12), (100, 20)] * 25
    ]
    sources = [random_words(rng, size) for size, _ in cases]
    copies = [
        substitute_words(source, positions)
        for source, (_, positions) in zip(sources, cases, strict=True)
    ]
    rows = run_passage_dedup(spark, [*sources, *copies])
    assert not any(row.passages for row in rows[: len(cases)])
    assert sum(row.n_removed_words >= 50 for row in rows[len(cases) :]) == len(cases)


def test_detects_duplicate_when_its_fragments_occur_in_earlier_documents(spark):
    rng = random.Random(4)
    sources = [random_words(rng, 72) for _ in range(40)]
    fragments = [
        [*random_words(rng, 30), *part, *random_words(rng, 30)]
        for source in sources
        for part in (source[:44], source[28:])
    ]
    rows = run_passage_dedup(spark, [*fragments, *sources, *sources])
    assert [row.n_removed_words for row in rows[-40:]] == [72] * 40


def test_detects_near_duplicate_when_its_fragments_occur_in_earlier_documents(spark):
    rng = random.Random(7)
    edits = [[35], range(4, 70, 5)] * 10
    sources = [random_words(rng, 72) for _ in edits]
    fragments = [part for source in sources for part in (source[:47], source[25:])] * 3
    rows = run_passage_dedup(
        spark, [*fragments, *sources, *map(substitute_words, sources, edits)]
    )
    # Only two matching words follow the edit at index 69, too few to extend a passage that meets the minimum length.
    assert [row.n_removed_words for row in rows] == [0] * (len(fragments) + 20) + [
        72,
        69,
    ] * 10
    assert all(
        passage.source_id == row.doc_id - 20 for row in rows for passage in row.passages
    )


def test_fully_removes_repetitive_and_reordered_duplicates(spark):
    rng = random.Random(5)
    word_runs = ["ha"] * 700 + ["ho"] * 300
    periodic = random_words(rng, 9) * 80
    first = random_words(rng, 90)
    second = random_words(rng, 90)
    rows = run_passage_dedup(
        spark,
        [word_runs, periodic, first + second, word_runs, periodic, second + first],
    )
    assert [row.n_removed_words for row in rows] == [0, 0, 0, 1000, 720, 180]


def test_job_removes_all_exact_repeats(spark, medium_dir):
    rows = jobs.remove_passages(spark, medium_dir).collect()
    assert_sound_and_complete(
        rows,
        {
            doc.doc_id: doc.text
            for doc in jobs.load_documents(spark, medium_dir).collect()
        },
    )
    assert any(passage.edits for row in rows for passage in row.passages)


def test_edge_case_rows_are_retained(odd_docs, set_broadcast_budget):
    set_broadcast_budget(0)
    result = remove_repeated_passages(odd_docs)
    expected = Counter(
        (doc_id, "" if doc_id == 6 else text)
        for doc_id, text, *_ in make_edge_case_rows()
    )
    assert Counter((row.doc_id, row.text) for row in result.collect()) == expected
    assert_passed_through(result, "passages")


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_passages(no_docs).count() == 0


def test_rejects_min_words_too_small_for_seeds():
    with pytest.raises(ValueError, match="must fit"):
        RepeatConfig(min_words=20)
