"""Jobs: each takes DataFrames (or a data folder) and returns a result DataFrame."""
