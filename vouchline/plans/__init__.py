"""Analyses and batch jobs for a referral programme."""
