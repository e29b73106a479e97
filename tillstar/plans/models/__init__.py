"""Models trained on sales data, and the campaign and order plans derived from them."""
