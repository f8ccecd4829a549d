"""Exploratory analysis of credit applications, and training and evaluation of a credit default model."""
