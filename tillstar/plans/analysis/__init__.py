"""Analyses of stores, products, demand, customers and baskets."""
