"""Test that random forests and AdaBoost build one set of histograms across Arrow batches."""

import numpy as np

from riskmill.learners.training_set import TrainingSet
from tests.support import make_features_df


def test_arrow_batches_in_partition_are_binned_as_one_block(spark):
    features = np.random.default_rng(1).integers(0, 9, (21_000, 2)).astype(float)
    df = make_features_df(spark, "row_id", features, label=np.arange(21_000) % 2)
    with TrainingSet(df, list("ab")) as training:
        assert training.binned_blocks.total(lambda block: [1, len(block["label"])]) == [
            1,
            21_000,
        ]
