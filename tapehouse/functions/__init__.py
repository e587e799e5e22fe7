"""Column expressions and small array kernels shared by the jobs."""
