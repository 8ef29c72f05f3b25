"""Check that approximate jobs match exact results within their error bounds."""

import pytest

from claimsift.operators import sketches
from claimsift.plans import features, features_sql
from tests.support import run_sql


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_vocabulary_size(spark, data_dir):
    ngrams = run_sql(data_dir, features_sql.NGRAM_OCCURRENCES).to_pandas()
    estimates = features.approx_vocabulary_size(spark, data_dir).collect()
    assert len(estimates) == 12
    for row in estimates:
        exact = ngrams.ngram[
            (ngrams.n == row.n) & ((ngrams.label == row.scope) | (row.scope == "all"))
        ]
        assert row.occurrences == len(exact)
        assert row.distinct_estimate == pytest.approx(exact.nunique(), rel=0.05, abs=2)


def test_frequent_bigrams(spark, data_dir):
    bigrams = (
        run_sql(data_dir, features_sql.NGRAM_OCCURRENCES).to_pandas().query("n == 2")
    )
    approx = features.approx_frequent_ngrams(spark, data_dir).toPandas()
    for label, exact in bigrams.groupby("label"):
        counts, total, actual = (
            exact.ngram.value_counts(),
            len(exact),
            approx[approx.label == label].set_index("bigram"),
        )
        required, allowed = (
            set(counts.index[counts >= total / divisor]) for divisor in (1000, 2000)
        )
        assert required <= set(actual.index) <= allowed
        assert (actual.total == total).all()
        assert (
            actual.count_estimate - counts[actual.index]
        ).abs().max() <= total / 2000


def test_ngram_at_support_threshold_is_detected_in_high_cardinality_data(spark):
    first_term = "CASE WHEN id % 1000 = 0 THEN 'often' WHEN id % 2500 = 1 THEN 'seldom' ELSE string(id) END"
    docs = spark.range(600_000).selectExpr(
        "'treat' AS label", f"array({first_term}, 'tea') AS terms"
    )
    (heavy_hitter,) = sketches.approx_frequent_ngrams(docs).collect()
    assert (heavy_hitter.ngram, heavy_hitter.total) == ("often tea", 600_000)
    assert heavy_hitter.count_estimate == pytest.approx(600, abs=150)


def test_length_quantiles(spark, data_dir):
    lengths = run_sql(data_dir, features_sql.TEXT_LENGTHS).to_pandas()
    estimates = features.approx_length_quantiles(spark, data_dir).collect()
    assert len(estimates) == 12
    for row in estimates:
        exact = lengths.length[lengths.corpus == row.corpus]
        assert row.texts == len(exact) and row.length_estimate in set(exact)
        assert 100 * (exact <= row.length_estimate).mean() >= row.percentile - 0.5
        assert 100 * (exact < row.length_estimate).mean() <= row.percentile + 0.5
