"""DataFrame transformations: each takes DataFrames and returns a lazy DataFrame."""
