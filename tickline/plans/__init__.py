"""Jobs: each reads the pipeline's tables from a folder and composes operators."""
