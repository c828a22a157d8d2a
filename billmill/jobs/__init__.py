"""Jobs that publish tables and files. Each job is safe to rerun after a failure."""
