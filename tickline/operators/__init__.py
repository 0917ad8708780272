"""Relational operators of the pipeline: pure DataFrame -> DataFrame functions."""
