"""Cohort building and outcome labeling for OMOP clinical data on Apache Spark.

The library turns raw OMOP tables (visits, labs, diagnoses, flowsheets) into
admission cohorts and labeled prediction windows. Every step is a
DataFrame-to-DataFrame transformation made of Spark's built-in expressions, so
Catalyst plans it and executors run it; only the sinks start jobs.
"""

from cohortforge.plans.cohorts import Cohort
from cohortforge.sources.catalog import Source

__all__ = ["Cohort", "Source"]
