"""Models for attribution, segmentation, propensity scoring, forecasting and recommendations."""
