"""Pipelines for the study of early oxygen exposure in ventilated septic shock, built on the operators.

Each subpackage contains DataFrame transformations, a ``queries`` module that runs them on a directory of
source tables, and a ``sql`` directory with equivalent plain SQL queries used by the tests.
"""
