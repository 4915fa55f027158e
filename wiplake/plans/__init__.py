"""Table jobs, the refresh manifest and the plant's reporting queries."""
