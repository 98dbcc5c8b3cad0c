"""Preparation of text corpora for training language models, at corpus scale."""
