"""Multi-table analytics for orders, deliveries, sellers, customers, products and review text."""
