"""Model training and scoring with saved models."""
