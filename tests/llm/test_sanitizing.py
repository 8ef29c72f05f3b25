"""Test PII detection against reference regexes, and disclosure scores against brute-force entity-term counts.

All names, addresses and numbers are synthetic.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
from collections import Counter

import pyarrow as pa
import pytest
import xxhash

from claimsift.llm import jobs
from claimsift.llm.identifiers import (
    IDENTIFIER_KINDS,
    normalize_entity,
    find_identifiers,
    replace_spans,
)
from claimsift.llm.sanitizing import PrivacyConfig, find_revealing_terms, sanitize
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    make_edge_case_rows,
    random_sentence,
)
from tests.support import random_texts

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
UNSMOOTHED = PrivacyConfig(smoothing=0)


def is_valid_match(kind: str, matched_text: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
    if kind == "card":
        luhn = sum(digits[-1::-2]) + sum(
            [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digit] for digit in digits[-2::-2]
        )
        return 14 <= len(digits) <= 19 and luhn % 10 == 0
    if kind == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    return kind == "email" or 10 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple]:
    matches = [
        (kind, match)
        for kind in IDENTIFIER_KINDS
        for match in re.finditer(PATTERNS[kind], text)
    ]
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], IDENTIFIER_KINDS.index(span[0])))


def reference_disclosures(texts: list[str], privacy: PrivacyConfig) -> dict[int, float]:
    """Map each revealing term's hash to its maximum disclosure score across entities."""
    tokens = {text: re.findall(r"[^\W_]+|😀", text.lower()) for text in texts}
    terms = {
        text: {*words, *(f"{word[:3]}*" for word in words)}
        for text, words in tokens.items()
    }
    entities = {
        text: {normalize_entity(text, span) for span in find_identifiers(text)}
        for text in texts
    }
    scores = Counter()
    for entity in set().union(*entities.values()):
        entity_texts = [text for text in terms if entity in entities[text]]
        background_counts = Counter(
            term
            for text in texts
            if entity not in entities[text]
            for term in terms[text]
        )
        for term, joint_count in Counter(
            term for text in entity_texts for term in terms[text]
        ).items():
            counts = (
                joint_count,
                len(entity_texts),
                joint_count + background_counts[term] + privacy.smoothing,
            )
            p_joint, p_entity, p_term = (count / len(texts) for count in counts)
            scores[term] = max(
                scores[term],
                math.log(p_joint / (p_entity * p_term)) / -math.log(p_entity),
            )
    return {
        xxhash.xxh64_intdigest(term.encode()): score
        for term, score in scores.items()
        if score >= privacy.threshold
    }


@pytest.fixture(scope="module")
def letters(spark):
    """Build nine signed letters of common words (one included three times), a note naming the signer, and 188 other texts."""
    rng = random.Random(0)
    filler = "regards to all of you and see you soon"
    bodies = [random_sentence(rng, 30) for _ in range(9)]
    signed = [
        f"{body} {filler} Wanda “Kowalczyk” zk77@example.org {filler}"
        for body in bodies
    ]
    others = [
        f"{random_sentence(rng, 30)} {bodies[i % 9]} {filler} Kowtow at example.org"
        for i in range(188)
    ]
    return documents(
        spark, enumerate([*signed, signed[0], signed[0], "😀 Ask KOWALCZYK.", *others])
    )


def test_identifiers_match_reference_regexes():
    fragments = [
        "@",
        "a",
        "x.y",
        "_",
        ".",
        "-",
        " ",
        "+",
        "(",
        "1",
        "00",
        "255.",
        "256",
        "1.2.3",
        "4111 1111",
        "é",
    ]
    match_counts = Counter()
    for text in random_texts(
        [*fragments, "+1 555", "41111111", "11111111"], count=40_000
    ):
        spans = [span[:3] for span in find_identifiers(text)]
        assert spans == reference_spans(text), text
        match_counts.update(span[0] for span in spans)
    assert min(match_counts[kind] for kind in IDENTIFIER_KINDS) > 100


def test_repetitive_input_is_scanned_in_linear_time():
    start_time = time.process_time()
    for unit in ("a", "7", "a@", "1 ", "1.", "+1 ", "@a.", "0"):
        find_identifiers(unit * 200_000 + ".1.1.1")
    assert time.process_time() - start_time < 20


def test_overlapping_identifiers_are_masked_together():
    text = "to 1.2.3.4@example.org, +1 555 010 9999"
    assert replace_spans(text, find_identifiers(text)) == "to [EMAIL], [PHONE]"


def test_disclosure_is_mutual_information_over_information_content(letters):
    scores = {
        row.term % 2**64: row.disclosure
        for row in find_revealing_terms(letters, UNSMOOTHED).collect()
    }
    surname_score = math.log((9 / 200) / ((9 / 200) * (10 / 200))) / -math.log(9 / 200)
    expected = {"kowalczyk": surname_score, "wanda": 1, "wan*": 1, "zk77": 1, "zk7*": 1}
    assert {
        term: scores[xxhash.xxh64_intdigest(term.encode())] for term in expected
    } == pytest.approx(expected)
    assert scores == pytest.approx(
        reference_disclosures([row.text for row in letters.collect()], UNSMOOTHED)
    )


@pytest.mark.parametrize(
    "privacy",
    [
        PrivacyConfig(),
        PrivacyConfig(threshold=0.7, smoothing=1),
        PrivacyConfig(threshold=0.3),
    ],
)
def test_disclosures_match_brute_force_on_random_corpus(spark, privacy):
    rng, texts = random.Random(privacy.threshold), []
    for _ in range(250):
        people = [
            int(rng.paretovariate(0.5)) % 90
            for _ in range(rng.choice([0, 0, 1, 1, 2, 12]))
        ]
        names = [
            f"{person}name"
            for person in [*people, rng.randrange(300)]
            if rng.random() < 0.7
        ]
        filler_words = (
            f"{int(rng.paretovariate(0.4))}word" for _ in range(rng.randrange(20))
        )
        texts.append(
            ", ".join(
                [
                    *names,
                    *filler_words,
                    *(f"u{person}@example.org" for person in people),
                ]
            )
        )
    texts += rng.choices(texts[:30], k=60)
    rows = find_revealing_terms(documents(spark, enumerate(texts)), privacy).collect()
    scores = {row.term % 2**64: row.disclosure for row in rows}
    assert scores == pytest.approx(reference_disclosures(texts, privacy)) and scores


def test_masks_names_occurring_in_only_one_or_two_documents(spark):
    rng = random.Random(3)
    pii_texts = [
        f"Dear Quill{person}, {random_sentence(rng, 20)} q{person}@example.org"
        for person in [*range(20), *range(10)]
    ]
    clean_texts = [f"Dear all, {random_sentence(rng, 20)}" for _ in range(170)]
    sanitized = [
        row.text
        for row in sanitize(documents(spark, enumerate(pii_texts + clean_texts)))
        .orderBy("doc_id")
        .collect()
    ]
    assert (
        all(text.startswith("Dear qui*,") for text in sanitized[:30])
        and sanitized[30:] == clean_texts
    )


def test_long_address_lists_avoid_quadratic_pairing(spark):
    entries = [f"Name{i} user{i}@example.org" for i in range(20_000)]
    address_lists = ["\n".join(entries[offset:]) for offset in (0, 10, 20)]
    start_time = time.monotonic()
    terms = (
        find_revealing_terms(
            documents(spark, enumerate([*address_lists, *entries[::2]]))
        )
        .toArrow()["term"]
        .to_pylist()
    )
    assert {xxhash.xxh64_intdigest(b"name%d" % i) for i in range(20_000)} <= {
        term % 2**64 for term in terms
    }
    assert time.monotonic() - start_time < 90


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_revealing_terms_are_generalized_or_removed_everywhere(
    letters, set_broadcast_budget, broadcast_bytes
):
    set_broadcast_budget(broadcast_bytes)
    before = letters.orderBy("doc_id").collect()
    after = sanitize(letters).orderBy("doc_id").collect()
    for old, new in zip(before[:11], after, strict=False):
        assert new.text == old.text.replace(
            "Wanda “Kowalczyk” zk77@example.org", "[REMOVED] “kow*” [EMAIL]"
        )
    assert (after[11].text, list(map(tuple, after[11].spans))) == (
        "😀 Ask kow*.",
        [("generalized", 6, 15, "kow*")],
    )
    assert [(row.text, row.spans) for row in after[12:]] == [
        (row.text, []) for row in before[12:]
    ]


@pytest.mark.parametrize("beside", [0, 5])
def test_name_discloses_email_regardless_of_distance(spark, beside):
    # Synthetic letters: the name is next to the email address in some and at the start of the text in the rest.
    rng = random.Random(2)
    near = [
        f"{random_sentence(rng, 40)} Quillfeather zk77@example.org"
        for _ in range(beside)
    ]
    far = [
        f"Quillfeather {random_sentence(rng, 40)} zk77@example.org"
        for _ in range(10 - beside)
    ]
    docs = documents(
        spark, enumerate([*near, *far, *(random_sentence(rng, 40) for _ in range(190))])
    )
    scores = {
        row.term % 2**64: row.disclosure
        for row in find_revealing_terms(docs, UNSMOOTHED).collect()
    }
    assert scores.get(xxhash.xxh64_intdigest(b"quillfeather")) == pytest.approx(1)
    assert not any("Quillfeather" in row.text for row in sanitize(docs).collect())


def test_protected_phrases_with_a_taxonomy(spark):
    rng = random.Random(1)
    sensitive_texts = [
        f"{random_sentence(rng, 20)} Case of Blue Fever on zelvorin" for _ in range(30)
    ]
    texts = [
        *sensitive_texts,
        "She takes zelvorin",
        *(
            f"{random_sentence(rng, 20)} Case of blue sky, fever on a drug"
            for _ in range(200)
        ),
    ]

    def generalize_terms(terms: pa.Array) -> pa.Array:
        return pa.array(
            [{"zelvorin": "drug"}.get(term, term) for term in terms.to_pylist()],
            pa.string(),
        )

    result = sanitize(
        documents(spark, enumerate(texts)),
        PrivacyConfig(["blue fever"], generalize=generalize_terms),
    )
    sanitized = [row.text for row in result.orderBy("doc_id").collect()]
    assert sanitized[0].endswith("Case of [PROTECTED] on drug")
    assert sanitized[30:] == ["She takes drug", *texts[31:]]


def test_job_reports_base_spans_and_preserves_clean_documents(spark, medium_dir):
    texts = {
        doc.doc_id: doc.text for doc in jobs.load_documents(spark, medium_dir).collect()
    }
    rows = jobs.sanitize_documents(spark, medium_dir).collect()
    n_clean_modified = 0
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert tuple(row)[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in IDENTIFIER_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(
            row.spans.split(",")
        ) and not reference_spans(row.sanitized_text)
        n_clean_modified += not spans and row.sanitized_text != texts[row.doc_id]
    assert n_clean_modified <= 0.003 * len(rows)


def test_edge_case_rows_pass_through_unchanged(odd_docs):
    result = sanitize(odd_docs)
    assert_passed_through(result, "spans")
    assert Counter((row.doc_id, row.text) for row in result.collect()) == Counter(
        row[:2] for row in make_edge_case_rows()
    )


def test_empty_input_returns_no_rows(no_docs):
    assert sanitize(no_docs).count() == 0
