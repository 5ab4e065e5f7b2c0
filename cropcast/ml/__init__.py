"""Distributed model training, explanation and scoring."""
