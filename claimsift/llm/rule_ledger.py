"""Evaluate quality rules in one scan of the texts, then apply and compare policies using bitmasks.

The ledger has one compact row per document, with its metrics and one bit per failed rule. A policy is two masks over
those bits, so trying another policy or running a rule ablation never rereads the texts. Most thresholds follow
Rae et al., 2021, "Scaling Language Models". Only built-in Spark expressions are used.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_count,
    bitwise_not,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    raise_error,
    regexp_count,
    right,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from claimsift.functions.sequences import bind
from claimsift.llm.columns import WORD_PATTERN, to_valid_utf8, split_on_whitespace
from claimsift.llm.function_words import STOP_WORDS

# Each rule's failure condition, as SQL over the metrics. Position determines the bit: append only, never reorder.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "few_letter_words": "10 * n_letter_words < 8 * n_words",
    "shouting": "2 * n_capitals > word_chars",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "few_stop_words": "n_stop_words < 2",
    "bullet_lines": "10 * n_bullet_lines > 9 * n_lines",
    "trailing_ellipses": "10 * n_ellipsis_lines > 3 * n_lines",
    "unfinished_lines": "10 * n_finished_lines < n_lines",
    "too_long": "n_words > 100000",
}
RULE_BITS = {name: 1 << idx for idx, name in enumerate(RULES)}


def build_rule_mask(rules: Sequence[str]) -> int:
    """Return the bitmask for the named rules."""
    if unknown := set(rules) - RULE_BITS.keys():
        raise ValueError(f"Unknown rules: {', '.join(sorted(unknown))}")
    return sum(RULE_BITS[name] for name in set(rules))


@dataclass(frozen=True)
class Policy:
    """Reject a document that fails any ``fatal`` rule, or more than ``tolerated`` of the ``warnings``."""

    version: int
    fatal: Sequence[str]
    warnings: Sequence[str] = ()
    tolerated: int = 1

    @property
    def rules(self) -> list[str]:
        """The distinct names of the rules that this policy checks."""
        return list(dict.fromkeys([*self.fatal, *self.warnings]))

    def keeps(self, failed_bits: Column) -> Column:
        """Return whether a document passes. The query fails if the ledger predates any of the policy's rules."""
        has_missing_rules = (
            bitwise_not("evaluated_bits").bitwiseAND(build_rule_mask(self.rules)) != 0
        )
        outdated_error = raise_error(
            f"Policy {self.version} needs rules that the ledger lacks; build the ledger again"
        )
        n_warnings = bit_count(failed_bits.bitwiseAND(build_rule_mask(self.warnings)))
        passes = (failed_bits.bitwiseAND(build_rule_mask(self.fatal)) == 0) & (
            n_warnings <= self.tolerated
        )
        return when(has_missing_rules, outdated_error).otherwise(passes)


BASE_POLICY = Policy(1, fatal=("too_short", "repeated_phrases"))
JUNK_POLICY = Policy(
    2,
    fatal=(
        *BASE_POLICY.fatal,
        "symbols",
        "word_length",
        "few_letter_words",
        "shouting",
    ),
)
CURRENT_POLICY = Policy(
    3,
    fatal=JUNK_POLICY.fatal,
    warnings=(
        "repeated_lines",
        "few_stop_words",
        "bullet_lines",
        "trailing_ellipses",
        "unfinished_lines",
        "too_long",
    ),
)
POLICIES = (BASE_POLICY, JUNK_POLICY, CURRENT_POLICY)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once. Sorting makes duplicate trigrams adjacent."""

    def build_trigram(word: Column, idx: Column) -> Column:
        return struct(
            concat_ws(" ", word, words[idx + 1], words[idx + 2]).alias("phrase"),
            idx.alias("at"),
        )

    def find_duplicate_starts(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, idx: Column) -> Column:
            return trigram["phrase"].isin(
                get(trigrams, idx - 1)["phrase"], get(trigrams, idx + 1)["phrase"]
            )

        return sort_array(F.filter(trigrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, idx: least(start - get(starts, idx - 1), lit(3))
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    sorted_trigrams = sort_array(
        transform(F.slice(words, 1, greatest(size(words) - 2, lit(0))), build_trigram)
    )
    return bind(bind(sorted_trigrams, find_duplicate_starts), count_covered_words)


def _build_metrics_struct(text: Column, words: Column, lines: Column) -> Column:
    def count_matches(items: Column, pattern: str) -> Column:
        return size(F.filter(items, lambda item: item.rlike(pattern)))

    line_suffixes = transform(
        lines, lambda line: right(rtrim(line, lit(" \t\r")), lit(3))
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_letter_words": count_matches(words, r"\p{L}"),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(*STOP_WORDS))),
        "n_bullet_lines": count_matches(lines, r"^\s*[-*•]"),
        "n_ellipsis_lines": count_matches(line_suffixes, r"(\.\.\.|…)$"),
        "n_finished_lines": count_matches(line_suffixes, r"""[.!?。"'”»)]$"""),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _compute_text_metrics(text: Column) -> Column:
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(
        split_on_whitespace(text),
        lambda words: bind(
            nonblank_lines, lambda lines: _build_metrics_struct(text, words, lines)
        ),
    )


def build_ledger(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the text metrics, ``failed_bits`` and ``evaluated_bits`` for every row, without a shuffle.

    Each row is evaluated independently on its full text, so duplicate rows and null ids are preserved; other columns
    are dropped. Blank lines are ignored. A null or empty text has all metrics equal to 0 and fails ``too_short``.
    Empty input gives an empty ledger.
    """
    metrics = docs.select(
        "doc_id", inline(transform(array(to_valid_utf8()), _compute_text_metrics))
    )
    failures = (
        expr(f"CAST({condition} AS BIGINT)") * RULE_BITS[name]
        for name, condition in RULES.items()
    )
    evaluated_bits = lit(build_rule_mask(list(RULES))).cast("long")
    return metrics.withColumns(
        {
            "failed_bits": reduce(operator.add, failures),
            "evaluated_bits": evaluated_bits,
        }
    )


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``failed_rules``, the names of the policy's rules that a document fails."""
    failed_bits = col("failed_bits")
    failed_rules = concat_ws(
        ",",
        *(
            when(failed_bits.bitwiseAND(build_rule_mask([name])) != 0, name)
            for name in policy.rules
        ),
    )
    return ledger.withColumns(
        {
            "kept": policy.keeps(failed_bits),
            "policy_version": lit(policy.version),
            "failed_rules": failed_rules,
        }
    )


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute the effect of dropping each rule from each policy, using document counts per distinct bit pattern.

    Returns one row per ``policy_version`` and ``rule`` with ``docs_kept`` by the policy, ``docs_failing`` the rule, and
    ``docs_regained`` and ``words_regained`` if the rule were dropped. Among documents that fail the rule,
    ``always_with`` and ``ever_with`` are bitmasks of the other rules failed by all and by any of them; both are null if
    no document fails it. An empty ledger gives no rows.
    """
    totals = [F.count("*").alias("docs"), F.sum("n_words").alias("words")]
    patterns = ledger.groupBy("failed_bits", "evaluated_bits").agg(*totals)
    failed_bits = col("failed_bits")
    ablations = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(name).alias("rule"),
            (failed_bits.bitwiseAND(build_rule_mask([name])) != 0).alias("fails"),
            failed_bits.bitwiseAND(~build_rule_mask([name])).alias("others"),
            policy.keeps(failed_bits).alias("kept"),
            policy.keeps(failed_bits.bitwiseAND(~build_rule_mask([name]))).alias(
                "kept_without"
            ),
        )
        for policy in policies
        for name in policy.rules
    ]
    outcomes = patterns.select("docs", "words", inline(array(*ablations)))
    return outcomes.groupBy("policy_version", "rule").agg(
        expr("sum(if(kept, docs, 0)) AS docs_kept"),
        expr("sum(if(fails, docs, 0)) AS docs_failing"),
        expr("sum(if(kept_without AND NOT kept, docs, 0)) AS docs_regained"),
        expr("sum(if(kept_without AND NOT kept, words, 0)) AS words_regained"),
        expr("bit_and(others) FILTER (WHERE fails) AS always_with"),
        expr("bit_or(others) FILTER (WHERE fails) AS ever_with"),
    )
