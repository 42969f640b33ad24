"""Forecasting, risk scoring and other statistical models."""
