"""Predictive models built on the silver tables. Each is trained only on data available before a cutoff date."""
