"""Output storage: CSV reports, versioned tables and work directories."""
