"""Preparation of text corpora for training language models: cleaning, mixing, formatting and scoring."""
