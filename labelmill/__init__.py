"""Prepare, profile and classify labelled short texts with Apache Spark."""
