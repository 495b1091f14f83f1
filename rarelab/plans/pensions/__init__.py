"""Pension portfolio jobs: labelled cohort, data profiling, balanced sampling and the mortality model."""
