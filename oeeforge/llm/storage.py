"""Intermediate tables in the cluster's shared checkpoint folder."""

from oeeforge.sources.writers import written

__all__ = ["written"]
