"""Reports: each is a function from DataFrames and typed parameters to a lazy DataFrame."""
