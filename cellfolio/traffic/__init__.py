"""Service quality, usage and mobility analytics based on HTTP records."""
