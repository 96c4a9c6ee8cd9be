"""DataFrame -> DataFrame building blocks shared by the report pipelines."""
