"""NumPy kernels that run inside Spark tasks on bounded blocks of rows."""
