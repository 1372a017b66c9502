"""The batch layer.

Each module exposes two interfaces: composable DataFrame functions, and named queries taking ``(spark, data_dir)``,
which read the tables in one data directory and write any output to a new working directory.
"""
