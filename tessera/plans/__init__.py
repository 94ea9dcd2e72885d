"""Named jobs over a dataset folder: each takes (spark, base_dir) and returns a DataFrame."""
