"""Audit analyses, each a function from DataFrames to a DataFrame.

Operators neither collect nor cache; thresholds are keyword arguments with the
defaults the detection rules use.
"""
