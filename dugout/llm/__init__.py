"""Text preprocessing for language model training, from web archives to packed sequences.

Each module implements one operator as DataFrame transformations; ``jobs`` applies them to the
stored tables. Nothing outside this package depends on it.
"""
