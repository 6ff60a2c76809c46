"""DataFrame -> DataFrame operators: the logic of every job."""
