"""Reusable DataFrame operators: skew-safe ordered scans and global ranks."""
