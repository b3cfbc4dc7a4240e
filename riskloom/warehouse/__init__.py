"""The star-schema warehouse: its tables, views and the jobs that write to them."""
