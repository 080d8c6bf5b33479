"""Near-duplicate detection using Order MinHash. See ``classes`` for the operators."""
