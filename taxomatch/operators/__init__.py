"""DataFrame-in, DataFrame-out operators of the matching pipeline."""
