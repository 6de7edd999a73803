"""Tests for model persistence and training jobs."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from riskmill.learners.boosting import Boosting
from riskmill.learners.bundle import Bundle
from riskmill.learners.forest import RandomForest
from riskmill.plans.modelling import cohort_training_set
from riskmill.sources.bundles import (
    copy_bundles,
    load_bundle,
    save_bundle,
)


@pytest.fixture(scope="module")
def cohort(spark, small_data):
    with cohort_training_set(spark, small_data, with_folds=True) as prepared_cohort:
        yield prepared_cohort


def test_failed_save_keeps_previous_bundle_current(
    spark, cohort, tmp_path, monkeypatch
):
    preparation, training_set = cohort
    previous_bundle = Bundle(
        "earlier", preparation, RandomForest(trees=2, depth=2).fit(training_set)
    )
    store_dir = f"{tmp_path}/store"
    copy_dir = f"{tmp_path}/copy"
    save_bundle(spark, previous_bundle, store_dir)

    def raise_os_error(*_):
        raise OSError("a crash made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("riskmill.sources.bundles.parameter_table", raise_os_error)
        save_bundle(spark, replace(previous_bundle, model_name="later"), store_dir)
    copy_bundles(spark, store_dir, copy_dir)
    for loaded in (load_bundle(spark, store_dir), load_bundle(spark, copy_dir)):
        assert loaded.model_name == "earlier"
        np.testing.assert_array_equal(
            loaded.model.trees.value, previous_bundle.model.trees.value
        )
