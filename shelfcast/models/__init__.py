"""Demand models, fitted and applied with Spark ML."""
