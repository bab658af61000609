"""Batch jobs that process feed files through the bronze, silver and gold layers."""
