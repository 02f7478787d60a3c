"""Default-risk modeling: splitting, encoding, fitting, tuning, evaluating and monitoring."""
