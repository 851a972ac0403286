"""Runnable jobs: each function takes a SparkSession and the folder holding
the raw tables and returns the job's result DataFrame.  Jobs that publish
tables write them under the session's output folder (see
``airtime.session.output_root``) and return what they wrote."""
