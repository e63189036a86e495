"""Jobs that profile data quality issues in the raw tables without modifying them."""
