"""Text corpus preparation for language model training: scoring, cleaning, mixing, tokenising and archiving.

The rest of the library does not depend on this package.
"""
