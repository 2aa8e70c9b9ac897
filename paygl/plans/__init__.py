"""The payroll computations and the end-to-end jobs, built from the operators."""
