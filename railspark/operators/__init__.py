"""DataFrame-in, DataFrame-out operators of the punctuality model."""
