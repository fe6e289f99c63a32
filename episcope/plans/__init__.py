"""End-to-end jobs: each reads landed tables from a data folder and returns a DataFrame."""
