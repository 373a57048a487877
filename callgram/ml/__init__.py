"""Spark ML stages for call sequences, and pipelines that are fitted on the full dataset and saved as a unit."""
