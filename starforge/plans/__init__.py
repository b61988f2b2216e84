"""Jobs: star loads, dimensions, lookups, arrivals and listening analytics."""
