"""Batch pipelines, with one package per domain.

A module contains up to three kinds of function, in this order:

* transformations take DataFrames and return a DataFrame;
* jobs take a session and paths, read the input, quarantine invalid records and write the output;
* queries take ``(spark, data_dir)`` and run a job or transformation on a directory of standard tables.

A ``.sql`` file named after a query contains the equivalent plain SQL; the tests compare their results.
"""
