"""Streaming jobs. Each takes a stream and an output folder, and returns the running query.

The output folder also holds the query's checkpoint, so restarting a job on the same folder resumes
it. No job uses a watermark, so late data is never dropped.
"""
