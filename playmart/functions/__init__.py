"""Column expressions shared by the jobs. All use Spark built-ins, with no Python UDFs."""
