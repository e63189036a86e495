"""Jobs that parse and analyze device logs, and export tables as log files."""
