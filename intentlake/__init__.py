"""Spark-native purchase-intent analytics for shop click logs.

The package turns a raw click log into point-in-time visitor features and
labels, evaluates and trains purchase-intent models, builds campaign
audiences, anomaly queues, segments, KPI forecasts and explanations, and
monitors models through drift measures and a prediction ledger joined to
late outcome labels. Every operator is a DataFrame-to-DataFrame function.
"""

__version__ = "0.1.0"
