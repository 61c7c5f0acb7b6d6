"""The fitted model as plain NumPy values, small enough to serialize with every task."""
