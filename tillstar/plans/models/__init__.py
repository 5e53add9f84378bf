"""Forecasting, prediction and clustering models fitted to the shop's data."""
