"""Reports and models over feeds, topics and tables, implemented as DataFrame transformations."""
