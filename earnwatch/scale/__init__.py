"""Skew-resistant joins, sorts and running totals.

Fleets report all their workers under one ID, so a single earner can make up a third of a table.
"""
