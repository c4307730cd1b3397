"""Sales dashboards and reports."""
