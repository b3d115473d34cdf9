"""Loading, cleaning, incremental updates and exploratory analysis of harvest observations."""
