"""Column expressions shared by the cohort and label jobs."""
