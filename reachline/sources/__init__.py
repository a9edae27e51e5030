"""Readers and writers for raw tables, CSV exports, staging views and stored tables."""
