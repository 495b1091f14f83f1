"""Rare-event classification on Spark: cohorts, balanced samples, baseline models and their evaluation."""

__version__ = "0.1.0"
