"""Dashboard reports on sales, products, customers and market baskets."""
