"""Operators for preparing language-model training text: filtering, near copies, scoring, token files and packing."""
