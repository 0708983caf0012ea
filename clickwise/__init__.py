"""clickwise: Spark-native feature engineering, training and reporting for ad-click logs.

Click logs are large and conversions are rare. The package turns a labelled click log into
calendar features, confidence-weighted target scores and per-group statistics, rebalances the
classes, fits a logistic classifier, and reports model quality, data quality and traffic
profiles. Every step is a plain DataFrame function or a ``pyspark.ml`` stage, so Catalyst plans
it and the work stays on the executors.
"""

__version__ = "0.1.0"
