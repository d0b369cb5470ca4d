"""Features, sampling, models and evaluation for forecasting next month's surges."""

DEFAULT_SEED = 42
