"""DataFrame patterns that stay exact and parallel under heavy key skew."""
