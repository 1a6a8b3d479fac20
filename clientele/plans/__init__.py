"""Jobs: read raw tables from a data folder, run the operators, publish results."""
