"""Batch jobs. Each takes a session and the folder of input tables, and returns its result as a DataFrame.

A job that writes tables also takes an ``output_dir``. Without one it writes to scratch space that lasts for the run.
"""
