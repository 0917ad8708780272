"""Readers for the pipeline's tables, raw zone and broker topics."""
