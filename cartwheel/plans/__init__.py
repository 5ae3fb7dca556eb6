"""Jobs composed from the operators: operational loads, warehouse refresh,
reports and data-quality checks."""
