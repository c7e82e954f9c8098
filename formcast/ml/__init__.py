"""Spark ML estimators for next-match prediction, with splitting, training and scoring utilities."""
