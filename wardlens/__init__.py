"""PySpark jobs for cohort selection and outcome analysis on intensive-care records."""

__version__ = "0.1.0"
