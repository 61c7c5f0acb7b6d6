"""The NumPy code that the corpus operators run inside their tasks, on one bounded batch at a time."""
