"""Jobs over a folder of calendar tables: each takes (spark, data_dir) and returns a DataFrame."""
