"""Jobs that deliver data to downstream consumers: zones, archives, extracts, databases and protected copies."""
