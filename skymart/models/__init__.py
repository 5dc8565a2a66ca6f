"""Fitted models: classifiers, forecasts, regressions and clusters."""
