"""Operators for preparing text, vector and page corpora for model training."""
