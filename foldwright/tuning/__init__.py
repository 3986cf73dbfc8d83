"""Model selection and hyperparameter tuning: cross-validation, parameter studies and training."""
