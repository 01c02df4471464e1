"""Batch jobs. Each takes a SparkSession and a source, and returns a DataFrame.

Unless a job documents otherwise, nights are the overnight stays of all guests, duplicate rows are
summed, a sum over no values is null, and a ratio with a null or zero denominator is null.
"""
