"""Spark jobs that turn raw tables into analytics results, feature tables and predictions."""

from tablecraft.session import build_session

__all__ = ["build_session"]
__version__ = "0.1.0"
