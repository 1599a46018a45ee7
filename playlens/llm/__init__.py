"""Operators that prepare training text: de-duplication, private data, languages, tokens, mixing."""
