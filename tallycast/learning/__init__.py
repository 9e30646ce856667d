"""Feature selection, gradient-boosted count models and evaluation experiments, built on MLlib."""
