"""Consumption models. Spark aggregates the rows into sums; only problems that pass a size check are solved in memory."""
