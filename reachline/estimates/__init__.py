"""Sketches and statistical models for estimating radius reduction costs and forecasting."""
