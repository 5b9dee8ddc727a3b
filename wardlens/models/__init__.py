"""Regression models. Rows are aggregated on the executors; only coefficients and small matrices are collected."""
