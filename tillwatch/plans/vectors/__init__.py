"""Customer purchase behaviour vectors and similarity search."""
