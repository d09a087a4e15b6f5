"""Binary classifiers on Spark ML: encoding, candidate models, cross-validation and stacking."""
