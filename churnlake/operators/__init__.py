"""DataFrame -> DataFrame building blocks of the lake."""
