"""Regression on categorical features: encoding, fitting, validation, saving and scoring."""
