"""DataFrame transformations used by the daily load and report."""
