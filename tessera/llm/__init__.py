"""Preparation of text, vector and web-page corpora for training language models."""
