"""Referral programme metrics: reward cost, conversion by channel and the pending backlog."""
