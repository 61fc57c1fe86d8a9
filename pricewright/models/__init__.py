"""Classifiers, hyperparameter tuning and the training run registry."""
