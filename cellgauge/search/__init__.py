"""Full-text and embedding search over areas."""
