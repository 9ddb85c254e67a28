"""Batch and streaming order settlement on Spark, with limited stock and multiple currencies."""
