"""Clean, aggregate and publish recurring SQL reports as Excel workbooks with Spark."""

__version__ = "0.1.0"
