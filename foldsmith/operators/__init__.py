"""DataFrame operators and fitted stages for profiling, preparation and evaluation."""
