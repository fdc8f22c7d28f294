"""Training, scoring, forecasting and explainability for AQI models."""
