"""End-to-end jobs. Each takes a session and the folder holding the tables,
plus keyword parameters, and returns a DataFrame."""
