"""Batch jobs: ingest, features, forecast, validation, holdout, exploration and the weekly run."""
