"""Training, scoring and probing small neural classifiers as data-parallel Spark jobs."""
