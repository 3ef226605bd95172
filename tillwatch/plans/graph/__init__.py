"""The graph of customers and the devices they share."""
