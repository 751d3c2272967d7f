"""Binary classifiers and their evaluation. Training uses Spark ML unless a module documents a reason not to."""
