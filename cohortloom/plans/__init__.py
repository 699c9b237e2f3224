"""The study's jobs, organised by pipeline stage.

Each job has two forms: a DataFrame transformation, and an entry point that takes a SparkSession
and the raw extract directory. Entry points that publish results also take an output directory
and a run date. The accompanying `.sql` files contain the equivalent queries in plain SQL.
"""
