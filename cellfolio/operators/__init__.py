"""Domain-independent DataFrame operators.

All operators return exact results and handle data skew by distributing the work for a hot key
across many tasks.
"""
