"""DataFrame operators: ordering, profiling, features, selection, drift, models, evaluation, reports."""
