"""Pipelines and reports composed from the operators."""
