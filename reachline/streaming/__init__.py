"""Structured Streaming queries that keep the warehouse tables up to date."""
