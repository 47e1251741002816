"""End-to-end jobs: pipelines over DataFrames and the named queries over a data folder."""
