"""The jobs, one module per catalog; each job takes a session and a folder of Parquet tables."""
