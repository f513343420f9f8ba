"""Operators that prepare text corpora, conversations and vectors for
training language models. Each module holds one operator; ``jobs`` applies
them to stored tables."""
