"""Subscription analytics on Spark.

Loads web-funnel, payment, product-event, advertising and fraud-alert records, links them with
identity and time-based joins, and builds tables for payment health, chargeback risk, funnel
conversion, marketing attribution and return on ad spend, plus data-quality and reconciliation jobs.
Every job is a function of DataFrames; Spark plans and runs it.
"""

__version__ = "0.1.0"
