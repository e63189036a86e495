"""Jobs that validate, route and parse schemaless queue messages."""
