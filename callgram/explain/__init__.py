"""Shapley attributions, anchor rules and counterfactuals.

The explainers take a *predictions* DataFrame: one row per model and sample, with the columns ``model``,
``sample_id``, ``class``, ``held_out``, ``features``, ``counts`` and ``predicted``. ``Predictions`` builds it from
sequences, or from the counts in a saved bundle.
"""
