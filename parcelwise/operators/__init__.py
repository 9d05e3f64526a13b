"""DataFrame operators: each takes typed DataFrames and returns a lazy DataFrame."""
