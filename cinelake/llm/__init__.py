"""Text preprocessing for language-model training: extraction, filtering, scoring and tokenization.

The operators take and return DataFrames. This package uses the library's general helpers, and
nothing else in the library depends on it.
"""
