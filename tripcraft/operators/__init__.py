"""DataFrame operators: cleaning, modelling, marts, profiling, quality checks and analyses."""
