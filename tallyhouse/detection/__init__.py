"""Fraud rules, laundering patterns, account networks and models."""
