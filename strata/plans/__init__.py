"""Pipelines and queries built from the operators: loads, checks and reports."""
