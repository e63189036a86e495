"""Jobs that inject defects into copies of clean tables to generate test input for the cleaning jobs."""
