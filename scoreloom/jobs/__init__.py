"""Batch jobs that take input tables and publish results and reports to an output folder."""
