"""DataFrame -> DataFrame operators.  Each one is a lazy plan; none collects data."""
