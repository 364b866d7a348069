"""Models built on historical referrals: validation failure prediction, success prediction and anomaly detection."""
