"""Reusable DataFrame operators: relational, aggregate, ordered-sequence and UDF surfaces."""
