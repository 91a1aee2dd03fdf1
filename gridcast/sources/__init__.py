"""Readers for the raw inputs: telemetry readings, weather files, issued forecasts, table profiles."""
