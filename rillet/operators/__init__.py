"""Operators: DataFrame in, DataFrame out; they build plans and never start a query."""
