"""DataFrame operators: cleaning, labelling, profiling, splits, joins and models."""
