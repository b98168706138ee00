"""The analytics, one module per business area. Every query is a function of DataFrames; the
``run_<query>(spark, folder)`` wrappers read the input tables from a folder with their declared schemas."""
