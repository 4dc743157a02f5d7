"""contrail: flight-disruption analytics on Apache Spark.

Builds a labelled flight dataset (schedules joined to the nearest hourly
weather at both ends), audits it, engineers features, trains and explains
boosted-tree models of cancellations and late arrivals, and scores tables or
streams of trip requests. Every job is a DataFrame plan; only the tree
explainer runs Python on executors, over Arrow batches.
"""

__version__ = "0.1.0"
