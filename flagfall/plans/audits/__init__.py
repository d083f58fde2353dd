"""Audits that reconcile source row counts and revenue, and flag anomalous feeds and records."""
