"""Gradient-boosted trees, cross-validation, random forest stacking and saved scoring models."""
