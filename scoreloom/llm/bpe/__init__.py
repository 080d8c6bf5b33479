"""Streaming byte-pair encoding and decoding. See ``columns`` for the DataFrame operators."""
