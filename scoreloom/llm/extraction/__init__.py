"""Main text extraction from web pages by per-host wrapper induction. See ``pages`` for the operator."""
