"""Data-quality rules, the suite that logs their results, and reports on that log."""
