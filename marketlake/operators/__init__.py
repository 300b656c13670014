"""DataFrame -> DataFrame building blocks: staging, mart, reports, checks, change capture."""
