"""Dropped connection analysis and identity resolution across phone numbers, SIMs and handsets."""
