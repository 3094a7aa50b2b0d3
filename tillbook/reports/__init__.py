"""Revenue reports by product, city and customer, and the dashboard views built on them."""
