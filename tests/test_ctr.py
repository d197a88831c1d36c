import pytest
from pyspark.sql import functions as F
from feedlab.plans import ctr as C
from tests.oracle import assert_same


@pytest.mark.parametrize("query,sql", [
    (C.ctr_describe_query, C.DESCRIBE_SQL),
    (C.ctr_imputation_query, C.IMPUTATION_SQL),
    (C.ctr_embedding_interactions_query, C.INTERACTIONS_SQL),
    (C.item_ctr_roc_curve_query, C.ROC_CURVE_SQL),
    (C.item_ctr_auc_query, C.AUC_SQL),
], ids=["describe", "imputation", "interactions", "roc_curve", "auc"])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


def test_correlation_laws(spark, odd_dir):
    rows = C.ctr_correlations_query(spark, odd_dir).collect()
    assert len(rows) == 10
    assert all(r.pearson is None or -1 <= r.pearson <= 1 for r in rows)
    # Spearman is a rank statistic: an increasing transform of a column leaves it unchanged.
    s = C.samples_of(spark, odd_dir)
    again = C.correlations(s.withColumn("user_item_imp", F.col("user_item_imp") ** 3 + 7)).collect()
    for a, b in zip(rows, again):
        assert (a.spearman is None and b.spearman is None) or abs(a.spearman - b.spearman) < 1e-9


@pytest.fixture(scope="module")
def split(spark, odd_dir):
    return C.split_rows(C.model_rows(C.samples_of(spark, odd_dir)))


def test_click_count_regression_is_clamped(spark, split):
    train, test = split
    lo, hi = train.agg(F.min("clicks"), F.max("clicks")).first()
    out = C.fm_click_count(train, test)
    assert out.filter((F.col("predicted") < lo) | (F.col("predicted") > hi)).count() == 0


def test_naive_bayes_probabilities(spark, odd_dir):
    rows = C.ctr_naive_bayes_query(spark, odd_dir).collect()
    assert rows and all(0 <= r.probability <= 1 for r in rows)
    assert all(r.prediction == float(r.probability > 0.5) for r in rows if abs(r.probability - 0.5) > 1e-12)
