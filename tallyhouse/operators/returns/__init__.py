"""Product returns: policy decisions, risk scoring and reports."""
