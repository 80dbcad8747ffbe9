"""I/O for CSV exports and reports, stored tables and shared scratch storage."""
