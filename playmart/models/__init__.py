"""Models for risk scoring, segmentation, user preferences, effect estimation and forecasting."""
