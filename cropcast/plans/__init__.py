"""End-to-end jobs. Each query function takes (spark, data_dir) and returns a
DataFrame; data_dir holds one Parquet dataset per raw table."""
