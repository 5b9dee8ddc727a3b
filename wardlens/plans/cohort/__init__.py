"""Analysis cohort selection: eligibility, sepsis, shock, chart review and exposure."""
