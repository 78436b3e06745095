"""The subscriber table, which joins all sources by phone number (MSISDN), and derived reports."""
