"""Retail analytics on tag reads: item lifecycles, conversion rates, linear models and forecasts."""

__version__ = "0.1.0"
