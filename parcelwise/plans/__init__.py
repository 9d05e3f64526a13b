"""Whole plans: the order feature table and the model experiments built on it."""
