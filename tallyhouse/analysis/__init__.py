"""Descriptive analyses of payments, complaints and indicators, implemented as DataFrame transformations."""
