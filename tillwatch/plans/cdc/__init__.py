"""Change data capture for the customer table of an application."""
