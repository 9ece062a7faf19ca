"""Product analytics on Spark: feature adoption, signup-cohort retention,
engagement, subscriptions, data-quality checks and event export.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own relational operators, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
