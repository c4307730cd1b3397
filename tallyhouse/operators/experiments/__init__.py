"""A/B tests: assignment, results and guardrails."""
