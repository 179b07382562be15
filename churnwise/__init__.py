"""churnwise: subscriber-retention analytics on Spark.

Stages a labelled subscriber snapshot and a landed price-index feed, builds
the customer feature view, describes and tests churn drivers, trains and
compares classifiers with stratified cross-validation, and scores active
customers for retention offers. Every job is a DataFrame plan; see the
``plans`` package for the jobs and ``operators`` for the reusable pieces.
"""

__version__ = "0.1.0"
