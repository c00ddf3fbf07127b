"""Fitted models, and the Spark jobs that fit, compare and blend them."""
