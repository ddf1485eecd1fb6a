"""Batch jobs that write warehouse tables.

Every job takes the session, the folder it reads (``data_dir``) and the warehouse it writes
(``output_dir``, by default a new folder in shared scratch space). It returns a view of what it wrote.
A job that was stopped is resumed by calling it again with the same arguments.
"""
