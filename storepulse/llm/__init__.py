"""Operators for preparing training corpora: tokenising, deduplicating, mixing, packing,
archiving and searching large document tables."""
