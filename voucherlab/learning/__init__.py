"""Learned segments and amount prediction with Spark ML."""
