"""Spark pipelines that compute sales and purchase turnover from an ERP ledger's CDC topics."""

__version__ = "0.1.0"
