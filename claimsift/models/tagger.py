"""Neural part-of-speech taggers: a trainable window-based model and a pretrained, inference-only recurrent model.

The trainable model uses a context window around each token (Collobert et al., 2011, "Natural Language Processing
(Almost) from Scratch"). Both models use spelling features, so they can tag out-of-vocabulary words.
"""

from __future__ import annotations

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import StructType

from claimsift.functions.labels import encode_labels
from claimsift.functions.scores import argmax_class
from claimsift.models.architectures import Pooled, Recurrent
from claimsift.models.examples import Examples, split_by_tokens
from claimsift.models.network import MAX_BATCH_TOKENS, Network, log_softmax
from claimsift.models.network_training import TrainingConfig, TrainingRun, init_network
from claimsift.models.parameters import EMBEDDING, Layers, VectorSource
from claimsift.models.tensors import tensor_shapes
from claimsift.operators.corpora import MAX_CLASSES, collect_class_sizes, filter_classes
from claimsift.operators.features import passthrough_columns
from claimsift.operators.tagging import UNKNOWN_TAG
from claimsift.operators.vocabulary import encode_tokens, ranked_vocabulary, term_index
from claimsift.runtime import collect_bounded, materialize

TAGGER_CONFIG = TrainingConfig(
    Pooled(width=32, hidden=64), epochs=8, learning_rate=0.02, batch_size=128
)

# Input features of the current (w), previous (p) and next (n) token. A digit gives the suffix length.
_TOKEN_FEATURES = {
    "w": "lower(token)",
    **{f"w{length}": f"lower(right(token, {length}))" for length in (1, 2, 3, 4)},
    "shape": r"""CASE WHEN token RLIKE r'\p{N}' THEN 'number' WHEN token = lower(token) THEN 'lower'
                      WHEN token = upper(token) THEN 'upper' WHEN place = 0 THEN 'first' ELSE 'capital' END""",
    "p": "lower(before)",
    "p2": "lower(right(before, 2))",
    "n": "lower(after)",
    "n2": "lower(right(after, 2))",
}
# The pretrained tagger's embedding tensors and their lookup keys. A token's input is the sum of the matching rows.
_SPELLING_FEATURES = {
    "word": "lower(token)",
    "ending": "right(lower(token), 3)",
    "initial": "left(token, 1)",
}


def _extract_context_features(df: DataFrame, tokens_col: str) -> DataFrame:
    """Explode an array of structs with a ``token`` field into rows of their fields and context features (``clues``)."""
    passthrough_cols = passthrough_columns(df, tokens_col)
    context_windows = arrays_zip(
        col(tokens_col).alias("entry"),
        F.slice(array_prepend(f"{tokens_col}.token", ""), 1, size(tokens_col)).alias(
            "before"
        ),
        F.slice(f"{tokens_col}.token", 2, size(tokens_col)).alias("after"),
    )
    features = array(
        *(
            F.expr(f"concat_ws('=', '{name}', {expr})")
            for name, expr in _TOKEN_FEATURES.items()
        )
    )
    exploded_df = df.select(
        *passthrough_cols, posexplode(context_windows).alias("place", "word")
    )
    exploded_df = exploded_df.select(
        *passthrough_cols, "word.entry.*", "place", "word.before", "word.after"
    )
    return exploded_df.withColumn("clues", features).drop("place", "before", "after")


def train_tagger(
    sentences_df: DataFrame, path: str, config: TrainingConfig = TAGGER_CONFIG
) -> TrainingRun:
    """Train a tagger on the sentences flagged ``learn`` and validate on the rest. Untagged tokens only provide context.

    ``sentences_df`` must have ``tagged_id`` and ``tokens``, an array of (``position``, ``token``, ``tag``) structs.
    """
    features_df = _extract_context_features(sentences_df, "tokens").where(
        "tag IS NOT NULL"
    )
    tokens_df = materialize(
        features_df.selectExpr(
            "struct(tagged_id, position) AS id", "learn", "clues", "tag"
        )
    )
    tags = list(collect_class_sizes(tokens_df.where("learn"), "tag")) or [UNKNOWN_TAG]
    vocabulary = term_index(
        ranked_vocabulary(tokens_df.where("learn"), "clues", min_count=2)
    )
    encoded_df = encode_tokens(
        filter_classes(tokens_df, tags, "tag"), "clues", vocabulary, "term_ids"
    )
    examples_df = materialize(
        encoded_df.select(
            "id", "learn", "term_ids", encode_labels("tag", tags).alias("label")
        )
    )

    # A network needs at least two classes, so duplicate the tag if there is only one.
    initial_network = init_network(
        config, vocabulary, tags if len(tags) > 1 else tags * 2
    )
    run = TrainingRun(sentences_df.sparkSession, path)
    run.train(initial_network, examples_df, config)
    return run


def tag_in_context(
    df: DataFrame, tagger: Network, tokens_col: str = "tokens"
) -> DataFrame:
    """Tag an array of structs with a ``token`` field.

    Return one row per struct, with its fields, the ``predicted`` tag and that tag's ``probability``.
    """
    features_df = _extract_context_features(df, tokens_col)
    passthrough_cols = passthrough_columns(features_df, "clues")
    return tagger.transform(features_df, "clues", keep=passthrough_cols).select(
        *passthrough_cols,
        argmax_class("probabilities", tagger.classes).alias("predicted"),
        array_max("probabilities").alias("probability"),
    )


def _tag_rows(
    architecture: Recurrent, rows: pa.Table, layers: Layers, source: VectorSource
) -> pa.Table:
    term_ids, examples = Examples.from_arrow(rows).compact()
    embeddings = source(term_ids).astype(np.float64)
    num_features = len(_SPELLING_FEATURES)
    logits = []
    for batch in examples.batches(
        split_by_tokens(
            np.arange(len(rows)), examples.lengths, num_features * MAX_BATCH_TOKENS
        )
    ):
        inputs = embeddings[batch.terms.reshape(-1, num_features)].sum(axis=1)
        logits.append(
            architecture.token_logits(layers, inputs, batch.lengths // num_features)
        )
    log_probs = log_softmax(np.concatenate(logits))
    offsets = np.append(0, np.cumsum(examples.lengths // num_features)).astype(np.int32)
    rows = rows.drop_columns("term_ids").append_column(
        "code", pa.ListArray.from_arrays(offsets, log_probs.argmax(axis=1))
    )
    return rows.append_column(
        "probability", pa.ListArray.from_arrays(offsets, np.exp(log_probs.max(axis=1)))
    )


def tag_with_tensors(
    df: DataFrame, tensors_df: DataFrame, tokens_col: str = "tokens"
) -> DataFrame:
    """Apply a saved recurrent tagger, returning ``position``, ``token``, ``tag`` and ``probability`` for each token.

    A token's input is the sum of its embeddings from the ``word``, ``ending`` and ``initial`` tensors, falling back to
    row 0 for out-of-vocabulary terms. Tag names come from the terms of the ``output`` tensor.
    """
    shapes = tensor_shapes(tensors_df)
    if missing := _SPELLING_FEATURES.keys() - shapes.keys():
        raise ValueError(f"The tagger lacks the tensors {sorted(missing)}")
    # Stack the three tensors into a single embedding matrix, the layout that every other network uses.
    offsets_sql = ", ".join(
        map(
            str, accumulate((shapes[name][0] for name in _SPELLING_FEATURES), initial=0)
        )
    )
    offset = F.expr(
        f"get(array({offsets_sql}), int(array_position(array{tuple(_SPELLING_FEATURES)}, tensor)) - 1)"
    )
    stacked_cols = {
        "tensor": when(offset.isNotNull(), EMBEDDING).otherwise(col("tensor")),
        "row_no": col("row_no") + coalesce(offset, lit(0)),
        "term": concat_ws("=", "tensor", "term"),
    }
    output_rows = collect_bounded(
        tensors_df.where("tensor = 'output'").select("row_no", "term"),
        MAX_CLASSES,
        "tags",
    )
    network = Network.from_tensors(
        tensors_df.withColumns(stacked_cols), [tag for _, tag in sorted(output_rows)]
    )

    features_sql = ", ".join(
        f"'{name}=' || {expr}" for name, expr in _SPELLING_FEATURES.items()
    )
    terms = F.expr(f"flatten(transform({tokens_col}, token -> array({features_sql})))")
    encoded_df = term_index(network.vocabulary, unique=False).translate(
        df, terms, "term_ids"
    )
    filled_ids = F.expr(
        f"transform(term_ids, (id, i) -> coalesce(id, array({offsets_sql})[i % {len(_SPELLING_FEATURES)}]))"
    )
    schema = StructType(
        [
            *df.schema,
            *StructType.fromDDL("code array<bigint>, probability array<double>"),
        ]
    )
    tag_fn = partial(_tag_rows, network.architecture)
    tagged_df = network.parameters.map_rows(
        encoded_df.withColumn("term_ids", filled_ids), tag_fn, schema
    )
    passthrough_df = df.drop(tokens_col)
    exploded_df = tagged_df.select(
        *passthrough_df.columns,
        posexplode(arrays_zip(tokens_col, "code", "probability")),
    )
    return exploded_df.select(
        *passthrough_df.columns,
        F.expr("pos + 1 AS position"),
        col("col")[tokens_col].alias("token"),
        get(lit(network.classes), F.expr("int(col.code)")).alias("tag"),
        "col.probability",
    )
