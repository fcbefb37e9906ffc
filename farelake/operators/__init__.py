"""Generic DataFrame operators with no taxi-specific logic."""
