"""Multi-step pipelines: the full batch job and incremental updates to stored tables."""
