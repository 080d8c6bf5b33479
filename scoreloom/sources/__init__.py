"""Readers and writers for input CSV files, submissions, versioned folders and keyed tables."""
