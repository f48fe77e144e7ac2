"""Forecasts and models built on point-in-time histories."""
