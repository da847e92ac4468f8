"""Exact ranks, quantiles and joins that stay parallel under heavy key skew."""
