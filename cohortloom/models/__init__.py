"""Logistic and Cox regression, fitting a whole grid of models at once.

Each Newton step is one Spark pass shared by all models still being fitted. Rows stay in their
partitions; only a likelihood, a gradient and a small matrix per model are collected to the driver.
"""
