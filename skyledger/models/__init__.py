"""Models trained on warehouse data: seasonality, forecasting, climate types, rainfall and sensor fault detection."""
