"""A linear model bundled with its text preprocessing, so it can be saved and applied to raw sentences."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sort_array

from claimsift.functions.sequences import ngrams
from claimsift.functions.text import lowercase_tokens, word_terms
from claimsift.models.linear import LinearModel
from claimsift.models.two_step import TwoStepModel
from claimsift.operators.lookup import Lookup
from claimsift.operators.normalize import Normalizer
from claimsift.runtime import require_path
from claimsift.sources.model_store import load_model, save_model


@dataclass(frozen=True, eq=False)
class Preparation:
    """Extracts n-grams of length ``min_n`` to ``max_n`` from normalized words, or all tokens without a normalizer."""

    normalizer: Normalizer | None = None
    min_n: int = 1
    max_n: int = 1

    def terms(self, sentences: DataFrame) -> DataFrame:
        """Replace ``sentence`` with its lowercase ``terms``."""
        if self.normalizer is None:
            tokenized = sentences.withColumn("terms", lowercase_tokens("sentence"))
        else:
            tokenized = self.normalizer.normalize(sentences, lowercase=True).withColumn(
                "terms", word_terms("sentence")
            )
        return tokenized.withColumn(
            "terms", ngrams("terms", self.min_n, self.max_n)
        ).drop("sentence")


@dataclass(frozen=True, eq=False)
class SentenceClassifier:
    """A fitted model and the preprocessing applied to its training data."""

    model: LinearModel | TwoStepModel
    preparation: Preparation

    def transform(self, sentences: DataFrame) -> DataFrame:
        """Replace ``sentence`` with the model's output columns. Sentences with the same terms get identical scores."""
        return self.model.transform(
            self.preparation.terms(sentences).withColumn("terms", sort_array("terms"))
        )

    def save(self, path: str) -> None:
        """Save the weights, term statistics, classes, n-gram range, stop words and lemmas."""
        steps = (
            [self.model.first, self.model.second]
            if isinstance(self.model, TwoStepModel)
            else [self.model]
        )
        preparation = {
            "min_n": self.preparation.min_n,
            "max_n": self.preparation.max_n,
            "rules": None,
        }
        if self.preparation.normalizer is not None:
            preparation["rules"] = f"rules-{uuid.uuid4().hex}"
            self.preparation.normalizer.rules.write.parquet(
                f"{require_path(path)}/{preparation['rules']}"
            )
        metadata = {
            "steps": [step.description for step in steps],
            "preparation": preparation,
        }
        save_model(steps[0].table.table, metadata, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SentenceClassifier:
        """Load a classifier and its preprocessing from ``path``."""
        weights, metadata, _ = load_model(spark, path)
        if "steps" not in metadata:
            raise ValueError(
                f"{path} does not hold a linear classifier with its text preparation"
            )
        table = Lookup.of(weights, "term")
        preparation = metadata["preparation"]
        steps = [LinearModel(table=table, **step) for step in metadata["steps"]]
        rules_dir = preparation.pop("rules")
        normalizer = (
            Normalizer.from_rules(spark.read.parquet(f"{path}/{rules_dir}"))
            if rules_dir
            else None
        )
        return cls(
            TwoStepModel(*steps) if len(steps) == 2 else steps[0],
            Preparation(normalizer, **preparation),
        )
