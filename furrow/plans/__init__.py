"""Jobs composed from operators: accepted tables, reports, checks, loads, exports."""
