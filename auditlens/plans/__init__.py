"""Composed plans: dashboard datasets for one scope, and named jobs over a data folder."""
