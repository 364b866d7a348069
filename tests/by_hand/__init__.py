"""Tests for tie-breaking, boundaries and invariants of the analyses, using synthetic data and hand-written results."""
