"""Training of per-subject and population-level models."""
