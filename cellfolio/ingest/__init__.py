"""Lossless ingestion of raw files into tables."""
