"""Analytical queries for sales, returns, products, vouchers and customers."""
