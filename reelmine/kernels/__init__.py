"""NumPy kernels that process one size-bounded tile of data, shuffled to a task by Spark."""
