"""Warehouse tables: keyed facts, the default timeline, reduction events and the hourly mart."""
