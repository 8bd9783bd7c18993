"""Reports on captures. Every function takes DataFrames and returns a DataFrame."""
