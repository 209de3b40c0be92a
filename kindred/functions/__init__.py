"""Column expressions and small array routines that run on executors."""
