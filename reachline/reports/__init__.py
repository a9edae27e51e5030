"""Exact reports on radii, reductions and sales."""
