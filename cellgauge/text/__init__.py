"""Text classification, description generation and embeddings for areas."""
