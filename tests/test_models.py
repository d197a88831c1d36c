import pytest
from feedlab.plans import regression as R


def test_price_regression_laws(spark, sf_small):
    out, models = R.compare_regressors(R.price_samples(spark, sf_small))
    rows = out.collect()
    assert len(rows) == 5 and all(r.rmse >= 0 and r.r2 <= 1 for r in rows)
    summary = R.model_summaries(models)
    assert len(summary["glm"]["p_values"]) == 5 and summary["linear"]["loss_history"]
