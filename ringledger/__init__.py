"""Call-detail-record extracts, reports and job monitoring on PySpark."""

__version__ = "0.1.0"
