"""Shared test utilities: synthetic tables, result comparison and query plan inspection."""
