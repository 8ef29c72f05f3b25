"""Bag-of-words classifier: softmax regression on term counts with a capped vocabulary."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, min_by

from claimsift.functions.labels import encode_labels
from claimsift.models.linear import LinearModel
from claimsift.models.parameters import to_tensor_rows
from claimsift.models.tensors import BIAS, TERMS, check_shapes, tensor_shapes
from claimsift.operators.corpora import collect_class_sizes
from claimsift.operators.lookup import Lookup
from claimsift.operators.vocabulary import UNKNOWN, count_terms


def fit_tensors(
    train_df: DataFrame,
    classes: Sequence,
    max_words: int = 3000,
    reg_param: float = 1e-3,
    max_iter: int = 40,
) -> DataFrame:
    """Fit multinomial logistic regression on the ``max_words`` most frequent ``terms`` and return the model's tensors.

    Capping the vocabulary keeps the model small enough for MLlib's solver regardless of corpus size.
    """
    class_sizes = collect_class_sizes(train_df)
    top_terms_df = (
        count_terms(train_df, "terms")
        .orderBy(desc("occurrences"), "term")
        .limit(max_words)
    )
    vocabulary = [row.term for row in top_terms_df.collect()] or [UNKNOWN]
    if all(label in class_sizes for label in classes):
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, inputCol="terms", outputCol="features"
        )
        features_df = vectorizer.transform(train_df).select(
            "features", encode_labels("label", classes).alias("label")
        )
        estimator = LogisticRegression(
            family="multinomial",
            regParam=reg_param,
            maxIter=max_iter,
            standardization=False,
        )
        model = estimator.fit(features_df)
        weights = model.coefficientMatrix.toArray().T
        bias = model.interceptVector.toArray()
    else:
        # A class with no examples has no finite optimum, so fall back to smoothed class priors.
        weights = np.zeros((len(vocabulary), len(classes)))
        bias = np.log([class_sizes.get(label, 0) + 1 for label in classes])
    tables = [
        to_tensor_rows(TERMS, weights).append_column("term", [vocabulary]),
        to_tensor_rows(BIAS, bias[None]),
    ]
    return train_df.sparkSession.createDataFrame(
        pa.concat_tables(tables, promote_options="default")
    ).coalesce(1)


def from_tensors(tensors_df: DataFrame, classes: Sequence) -> LinearModel:
    """Build a linear model from the ``terms`` and ``bias`` tensors, keeping the first row for duplicate terms."""
    shapes = tensor_shapes(tensors_df)
    if TERMS not in shapes:
        raise ValueError(f"A bag-of-words network needs a tensor named {TERMS}")
    check_shapes(shapes, len(classes))
    bias = tensors_df.where(col("tensor") == BIAS).first().weights
    terms_df = tensors_df.where(col("tensor") == TERMS).where("term IS NOT NULL")
    weights_df = terms_df.groupBy("term").agg(
        min_by("weights", "row_no").cast("array<double>").alias("weights")
    )
    return LinearModel(list(classes), bias, Lookup.of(weights_df, "term"))
