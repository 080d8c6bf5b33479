"""DataFrame transformations. Writing results is left to the jobs."""
