"""Disease surveillance analytics on PySpark: cleaning, risk scores, surges and forecasts."""

__version__ = "0.1.0"
