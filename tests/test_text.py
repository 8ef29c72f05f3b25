"""Test text and array expressions against pure Python reference implementations."""

import string
import unicodedata
from collections import Counter
from itertools import groupby

import pytest

from claimsift.functions import sequences, text
from claimsift.functions.labels import (
    encode_labels,
    label_by_precedence,
    label_by_score,
    label_exclusive,
)
from claimsift.operators.normalize import Normalizer, default_stop_words
from tests.support import evaluate, random_texts

TEXTS = random_texts([*"aB3_-.'\",;(é²٣ΣİǅⅣ’–𝐀🎬 \n  \x85́", "<br />", "<BR />"])


def is_word_character(character: str) -> bool:
    return character == "_" or unicodedata.category(character)[0] in "LN"


def reference_tokens(sentence: str) -> list[str]:
    padded = f" {sentence} "
    in_word = [
        is_word_character(char)
        or (
            char in "-.'"
            and is_word_character(prev_char)
            and is_word_character(next_char)
        )
        for prev_char, char, next_char in zip(padded, sentence, padded[2:])
    ]
    tokens = []
    for is_word, run in groupby(zip(sentence, in_word), key=lambda pair: pair[1]):
        characters = [character for character, _ in run if not character.isspace()]
        tokens += ["".join(characters)] if is_word else characters
    return tokens


def reference_clean(sentence: str) -> str:
    filtered = "".join(
        c for c in sentence if not c.isdecimal() and c not in string.punctuation
    ).lower()
    padded = f" {filtered} "
    characters = (
        char
        for prev_char, char, next_char in zip(padded, filtered, padded[2:])
        if char not in string.ascii_letters
        or is_word_character(prev_char)
        or is_word_character(next_char)
    )
    return " ".join("".join(characters).split())


def reference_word_terms(sentence: str) -> list[str]:
    runs = (
        "".join(run)
        for is_word, run in groupby(sentence.lower(), is_word_character)
        if is_word
    )
    return [run for run in runs if len(run) > 1]


def reference_spaced_terms(sentence: str) -> list[str]:
    return "".join(
        " " if c in string.punctuation and c != "'" else c for c in sentence.lower()
    ).split()


def reference_basic_terms(sentence: str) -> list[str]:
    cleaned = sentence.lower().replace('"', "").replace("<br />", " ")
    return "".join(
        " " if c in ";:" else f" {c} " if c in "'.,()!?" else c for c in cleaned
    ).split()


@pytest.mark.parametrize(
    ("function", "plain"),
    [
        (text.tokenize, reference_tokens),
        (
            text.word_tokens,
            lambda sentence: [
                token
                for token in reference_tokens(sentence)
                if is_word_character(token[0])
            ],
        ),
        (
            text.lowercase_tokens,
            lambda sentence: [token.lower() for token in reference_tokens(sentence)],
        ),
        (text.clean_text, reference_clean),
        (text.word_terms, reference_word_terms),
        (text.spaced_terms, reference_spaced_terms),
        (text.basic_terms, reference_basic_terms),
    ],
)
def test_text_function_matches_reference(spark, function, plain):
    texts = [*TEXTS, None, "ab-" * 50_000]
    for sentence, result in zip(
        texts, evaluate(spark, function("text"), text=texts), strict=True
    ):
        assert result == plain(sentence or ""), repr(sentence)


def test_tokenize_and_clean_text_examples(spark):
    (tokens,) = evaluate(
        spark, text.tokenize("text"), text=["In 2020, low-fat cafés didn't cut 3.5%."]
    )
    assert tokens == [
        "In",
        "2020",
        ",",
        "low-fat",
        "cafés",
        "didn't",
        "cut",
        "3.5",
        "%",
        ".",
    ]
    assert evaluate(
        spark, text.clean_text("text"), text=["J. Doe: low-fat  diet, 25 g (B12)!"]
    ) == ["doe lowfat diet"]


def test_clean_text_is_idempotent(spark):
    assert all(
        evaluate(
            spark,
            text.clean_text(text.clean_text("text")) == text.clean_text("text"),
            text=TEXTS,
        )
    )


def test_normalizer_rules(spark):
    lexicon = spark.createDataFrame(
        [
            ("cans", "noun", "can"),
            ("mice", "noun", "mouse"),
            ("mouse", "noun", "rat"),
            ("ran", "verb", "run"),
        ],
        "form string, pos string, lemma string",
    )
    normalizer = Normalizer(default_stop_words(spark), lexicon)
    docs = spark.createDataFrame(
        [("In the cans, Mice ran; mice can.",)], "sentence string"
    )
    assert normalizer.normalize(docs).first().sentence == "In can Mice ran mouse"
    assert (
        normalizer.normalize(docs, lowercase=True).first().sentence
        == "can mouse ran mouse"
    )


@pytest.mark.parametrize(("min_n", "max_n"), [(1, 1), (1, 3), (2, 2), (3, 4)])
def test_ngrams(spark, min_n, max_n):
    term_lists = [
        list(letters) for letters in random_texts("abc", count=100, longest=6)
    ]
    expected = [
        [
            " ".join(terms[i : i + n])
            for n in range(min_n, max_n + 1)
            for i in range(len(terms) - n + 1)
        ]
        for terms in term_lists
    ]
    assert (
        evaluate(spark, sequences.ngrams("terms", min_n, max_n), terms=term_lists)
        == expected
    )


def test_term_counts(spark):
    term_lists = [
        list(letters) for letters in random_texts("abcdef", count=200, longest=8)
    ]
    for terms, counts in zip(
        term_lists,
        evaluate(spark, sequences.term_counts("terms"), terms=term_lists),
        strict=True,
    ):
        assert sorted(
            (entry["term"], entry["occurrences"]) for entry in counts
        ) == sorted(Counter(terms).items())


@pytest.mark.parametrize(
    ("pad", "cut", "expected"),
    [
        ("right", "right", [[9, 9, 9], [1, 9, 9], [1, 2, 3]]),
        ("left", "left", [[9, 9, 9], [9, 9, 1], [2, 3, 4]]),
    ],
)
def test_padding_and_truncation_sides(spark, pad, cut, expected):
    assert (
        evaluate(
            spark,
            sequences.pad_sequences("ids", 3, 9, pad, cut),
            ids=[[], [1], [1, 2, 3, 4]],
        )
        == expected
    )


def test_labeling_rules_differ_on_conflicting_and_missing_flags(spark):
    flags = {
        "is_cause": [0.0, 1.0, 0.0, 1.0, None, float("nan")],
        "is_treat": [0.0, 0.0, 1.0, 1.0, 1.0, 0.0],
    }
    assert (
        evaluate(spark, label_by_precedence(), **flags)
        == "neutral cause treat treat treat neutral".split()
    )
    assert (
        evaluate(spark, label_exclusive(), **flags)
        == "neutral cause treat neutral neutral neutral".split()
    )


def test_only_negative_crowd_scores_are_labeled_zero(spark):
    assert evaluate(
        spark, label_by_score(), crowd=[-0.1, 0.0, 0.7, None, float("nan")]
    ) == [0, 1, 1, 1, 1]


@pytest.mark.parametrize("label", ["cures", None])
def test_encode_labels_raises_on_unknown_label(spark, label):
    with pytest.raises(Exception, match="has no code"):
        evaluate(spark, encode_labels("label"), label=["treat", label])
