"""Text preprocessing for LLM training: extraction, filtering, deduplication and packing.

Nothing else in lineflow depends on this package. See ``README.md`` in this directory for a guide.
"""
