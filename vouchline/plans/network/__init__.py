"""Graph-based fraud detection: fraud rings, duplicate accounts, referral chains and cycles."""
