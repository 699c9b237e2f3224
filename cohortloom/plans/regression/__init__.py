"""Logistic regression models and result tables for the association between body composition and CH."""
