"""Readers and writers for the review, catalogue, arrival and prediction tables."""
