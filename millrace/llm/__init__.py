"""Operators that prepare a text corpus for training language models: filter, deduplicate, sanitise, score and pack."""
