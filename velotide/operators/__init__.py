"""DataFrame-in, DataFrame-out operators. None of them touch storage."""
