"""DataFrame operators: cleaning, quality checks, customers, reports, warehouse, catalog."""
