"""Whole jobs: the import pipeline and the table-level jobs built on the operators."""
