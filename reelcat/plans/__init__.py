"""Jobs and questions composed from the operators: normalisation, loads, mart, analytics."""
