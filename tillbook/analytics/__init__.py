"""Analytics beyond the core reports: trends, multidimensional breakdowns, buyer metrics and approximate aggregates."""
