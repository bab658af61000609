"""Reconcile member records from many source systems into one golden record per person, on Spark."""

__version__ = "0.1.0"
