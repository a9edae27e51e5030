"""Delivery-radius analytics on Spark: default radii, radius reductions and their cost."""

__version__ = "0.1.0"
