"""Population-level analyses that extend the study's methods to all stays, lab items and diagnosis codes."""
