"""Reading input tables and files, and writing results."""
