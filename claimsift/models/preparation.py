"""Text preprocessing that converts raw sentences to a network's input tokens, with the lookup tables it requires."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame

from claimsift.functions.sequences import pad_sequences
from claimsift.functions.text import (
    clean_text,
    lowercase_tokens,
    lowercase_words,
    render_tags,
    spaced_terms,
    split_words,
    tagged_terms,
)
from claimsift.operators.lookup import Lookup
from claimsift.operators.normalize import Normalizer
from claimsift.operators.tagging import build_tag_index, tag_tokens
from claimsift.operators.vocabulary import PADDING

TOKENIZERS = {
    "tokens": lowercase_tokens,
    "words": lowercase_words,
    "tagged": tagged_terms,
    "spaced": spaced_terms,
}


@dataclass(frozen=True, eq=False)
class TextPreparation:
    """Preprocessing pipeline that optionally normalizes, cleans and tags each sentence before tokenizing it.

    ``tokenizer`` names one of :data:`TOKENIZERS`. If ``length`` is set, tokens are truncated or left-padded to it.
    """

    tokenizer: str = "tokens"
    normalizer: Normalizer | None = None
    cleaned: bool = False
    tags: Lookup | None = None
    length: int | None = None

    def __post_init__(self) -> None:
        if self.tokenizer not in TOKENIZERS:
            raise ValueError(
                f"Unknown tokenizer {self.tokenizer!r}; choose from {', '.join(TOKENIZERS)}"
            )

    def render(self, df: DataFrame) -> DataFrame:
        """Replace each raw ``sentence`` with its preprocessed text, as it would appear in a dataset."""
        if self.normalizer is not None:
            df = self.normalizer.normalize(df)
        if self.cleaned:
            df = df.withColumn("sentence", clean_text("sentence"))
        if self.tags is not None:
            tagged_df = tag_tokens(
                df.withColumn("_words", split_words("sentence")),
                "_words",
                self.tags,
                "_tags",
            )
            df = tagged_df.withColumn("sentence", render_tags("_words", "_tags")).drop(
                "_words", "_tags"
            )
        return df

    def split(self) -> Column:
        """Tokenize the preprocessed ``sentence`` column, without truncation or padding."""
        return TOKENIZERS[self.tokenizer]("sentence")

    def with_tokens(self, df: DataFrame) -> DataFrame:
        """Replace the raw ``sentence`` with its preprocessed text (``prepared``) and the network's input ``tokens``."""
        tokenized_df = (
            self.render(df)
            .withColumn("tokens", self.split())
            .withColumnRenamed("sentence", "prepared")
        )
        if self.length is None:
            return tokenized_df
        return tokenized_df.withColumn(
            "tokens", pad_sequences("tokens", self.length, PADDING, pad="left")
        )

    @property
    def settings(self) -> dict[str, Any]:
        """The settings to save alongside :attr:`tables`."""
        return {
            "tokenizer": self.tokenizer,
            "cleaned": self.cleaned,
            "length": self.length,
        }

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The lookup tables in use: ``rules`` (stop words and lemmas) and ``tags`` (the tag lexicon)."""
        tables = {
            "rules": self.normalizer and self.normalizer.rules,
            "tags": self.tags and self.tags.table,
        }
        return {name: table for name, table in tables.items() if table is not None}

    @classmethod
    def restore(
        cls, settings: Mapping[str, Any], tables: Mapping[str, DataFrame]
    ) -> TextPreparation:
        """Rebuild the pipeline from its saved :attr:`settings` and :attr:`tables`."""
        if not isinstance(settings, Mapping):
            raise ValueError(
                f"The preparation {settings!r} was stored without its word tables; train the model again"
            )
        normalizer = (
            Normalizer.from_rules(tables["rules"]) if "rules" in tables else None
        )
        return cls(
            normalizer=normalizer,
            tags=build_tag_index(tables["tags"]) if "tags" in tables else None,
            **settings,
        )
