"""Cohort recommendations for new business buyers, built on Spark DataFrames.

The package merges app events and order history into one interaction log,
turns interactions into implicit ratings, fits rating models, ranks items per
cohort of business segment and city, and evaluates the lists against the first
orders of held-out buyers. Every step is a function from DataFrames to a
DataFrame so that Catalyst plans the whole job.
"""

from cohortrec.config import JobConfig

__all__ = ["JobConfig"]
