"""Reports and models over the feeds and the star schema. Each takes (spark, data_dir)."""
