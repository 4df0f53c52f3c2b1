"""Feature engineering and distributed training for the forecasting models."""
