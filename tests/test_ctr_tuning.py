"""Grid search for the click model."""

import pytest
from feedlab.plans import ctr, ctr_tuning


def test_unknown_parameter_is_rejected(spark, odd_dir):
    train, _ = ctr.split_rows(ctr.model_rows(ctr.samples_of(spark, odd_dir)))
    with pytest.raises(ValueError, match="depth"):
        ctr_tuning.tune_logistic(train, {"regParam": [0.1], "depth": [3]})
