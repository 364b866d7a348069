"""Idempotent, restartable jobs that update stored tables one batch at a time."""
