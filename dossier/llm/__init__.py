"""Operators for preparing language-model training text: clean, de-duplicate, score, mix and export."""
