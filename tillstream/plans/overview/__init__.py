"""Jobs and reports that combine multiple logs."""
