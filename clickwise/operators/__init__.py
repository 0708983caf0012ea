"""DataFrame-to-DataFrame operators: encoders, group statistics, sampling, scaling,
metrics and profiling."""
