"""Jobs that clean, reconcile, load and refresh the film tables."""
