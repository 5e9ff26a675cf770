"""Generic distributed operators with no cricket-specific logic."""
