"""Radio coverage per SIM, location and cell, computed from geolocated measurement samples."""
