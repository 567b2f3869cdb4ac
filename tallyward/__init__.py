"""Tallyward: loading, auditing, staging and reporting of outpatient clinic records on Spark."""

__version__ = "0.1.0"
