"""DataFrame operators: collector, startups, daily-active table, orders, sales and reports."""
