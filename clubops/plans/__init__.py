"""Multi-step runs built from the operators: the daily close and table validation."""
