"""Query plan building blocks that the operators use to bound task size on large, skewed data."""
