"""Column expressions: every rule here is a built-in Spark expression, so it runs
inside whole-stage code generation with no Python on the executors."""
