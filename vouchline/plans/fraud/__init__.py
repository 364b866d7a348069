"""Detect fraud that row-level validation misses and prioritize referrers for review."""
