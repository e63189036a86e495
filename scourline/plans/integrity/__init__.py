"""Jobs that restore keys and constraints, resolve identities, and keep tables in sync with change data."""
