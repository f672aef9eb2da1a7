"""DataFrame -> DataFrame building blocks of the runtime workload."""
