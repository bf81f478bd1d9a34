"""Jobs composed from the operators: each takes a session and the folder of raw tables."""
