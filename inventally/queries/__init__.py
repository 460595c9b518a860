"""Ready-made analyses over a folder of Parquet tables.

Every query is a function of a session and that folder, and returns a DataFrame. Those that save outputs
write them to the application's scratch folder; call the jobs in ``plans`` and ``streaming`` yourself to
keep them. ``sql`` states the same results independently for DuckDB, wherever SQL can.
"""
