"""Column expressions built on Spark functions. None of them triggers a Spark job."""
