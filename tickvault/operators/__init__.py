"""DataFrame -> DataFrame operators: cleaning, analytics, ticks, folds, serving."""
