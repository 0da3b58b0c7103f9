"""Table schemas, CSV deliveries, validated loads and stored results."""
