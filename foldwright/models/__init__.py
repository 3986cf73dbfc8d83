"""Learners for classification and regression, and the registry that builds them by name."""
