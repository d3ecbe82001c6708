"""Column expressions shared by the rest of the library. Nothing here triggers a Spark job."""
