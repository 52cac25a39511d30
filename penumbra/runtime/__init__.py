"""Spark utilities shared by the operators: caching, bounded driver transfers, joins and storage."""
