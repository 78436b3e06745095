"""Network quality reports and per-subscriber experience tables for a mobile operator."""

__version__ = "0.1.0"
