"""NumPy kernels that Spark tasks apply to one small batch of images at a time."""
