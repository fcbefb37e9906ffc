"""Vendor and fleet batch reports built from silver and the trip archive."""
