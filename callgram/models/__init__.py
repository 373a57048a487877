"""Fitted classifiers: their representation, scoring and bundles."""
