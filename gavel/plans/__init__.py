"""Whole jobs: each reads the stored tables from a folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``; jobs that publish tables write them
under a fresh run folder of the session's shared checkpoint root (see
``gavel.session``) unless an output folder is given.
"""
