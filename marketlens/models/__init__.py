"""Analyses that fit a model or iterate to convergence, and therefore trigger Spark jobs when called."""
