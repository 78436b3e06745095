"""Cell and base station quality metrics, computed from hourly counters and the site list."""
