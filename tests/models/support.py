"""Shared helpers for the model tests."""

from pyspark.sql import DataFrame

FEATURES = ["size", "kind", "never_known"]
