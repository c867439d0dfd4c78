"""Reusable operators Spark lacks as one call: prefix lookup, interval joins, statistics, top-k."""
