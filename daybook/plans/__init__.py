"""Batch jobs.

Each module contains DataFrame transformations that implement the logic, and jobs that take
``(spark, data_dir)``, read tables from a data folder and apply those transformations. Jobs that
write tables also take an ``output_dir``, which defaults to a scratch folder.
"""
