"""Relational and graph building blocks over flight DataFrames."""
