"""Customer profiles, segments, retention and churn."""
