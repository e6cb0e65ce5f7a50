"""Classifier selection with MLlib: seeded training samples, a timed model search, held-out
metrics per trial and batch scoring with saved or caller-supplied models."""
