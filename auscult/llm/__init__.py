"""Text preprocessing for language model training: filtering, deduplication, privacy, mixing and tokenization.

Operators accept any DataFrame with the required columns. ``queries`` applies each one to a directory of tables.
Nothing else in the library depends on this subpackage.
"""
