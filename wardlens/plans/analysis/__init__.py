"""Descriptive statistics for the analysis cohort and estimates of the effect of hyperoxemia on outcomes."""
