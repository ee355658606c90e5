"""Operators that prepare a text corpus for training language models, and their ready-made queries."""
