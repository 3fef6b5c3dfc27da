"""Named jobs built from the operators: datasets, serving queries, experiments."""
