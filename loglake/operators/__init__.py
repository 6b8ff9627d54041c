"""DataFrame -> DataFrame operators: parsing, marts, reports, sketches and checks."""
