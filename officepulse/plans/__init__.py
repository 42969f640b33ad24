"""Reports and batch jobs, organized by subject area.

Each takes a SparkSession and a *source* (a folder of Parquet tables or a ``Tables`` instance) and
returns a DataFrame. Jobs that write data take an ``output`` folder, which defaults to scratch
space. A ``<name>.sql`` file alongside the code contains the equivalent SQL query.
"""
