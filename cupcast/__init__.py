"""A football tournament data warehouse and forecasting pipeline built on Apache Spark."""
