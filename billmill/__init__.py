"""Monthly billing reports on Spark: from ERP extracts to client reports and a ledger."""

__version__ = "0.1.0"
