"""The jobs: each takes a Spark session and the folder of the warehouse export (plus optional
parameters) and returns a lazy DataFrame. Reference SQL for DuckDB sits beside a job as a
``*_SQL`` constant where the result can be stated in SQL; the tests compare the two."""
