"""Reusable DataFrame operators: the sales-fact joins, NULL- and skew-aware
lookups, ranking, basket pairs and correlation, frequent itemsets and
connected components."""
