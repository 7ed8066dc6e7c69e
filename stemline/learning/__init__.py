"""Models that impute missing targets, dates and predecessors in a manually maintained registry."""
