"""Classifiers, cross-validation and model explanation.

A ``TrainingSet`` holds preprocessed, labelled rows, and a ``Subset`` selects part of it, such as
all folds but one. A ``Learner`` is a set of hyperparameters; a ``Trial`` pairs it with a training
subset and produces a ``Model``. A ``ScoringRequest`` pairs a model with the subset to score. Trials
and scoring requests are batched so that one pass over the data covers a whole hyperparameter grid.

To add a learner, subclass ``Learner`` and implement ``fit_many``, subclass ``Model`` and implement
``probability``, then register the model in ``sources.model_state`` so it can be saved in bundles.
"""
