"""Jobs that split each raw extract into clean tables and dead-letter tables."""
