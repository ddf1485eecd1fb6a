"""Generic DataFrame operators with no weather-specific logic."""
