"""Storage I/O for feed files, scratch tables and the warehouse."""
