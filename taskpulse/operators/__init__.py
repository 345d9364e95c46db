"""DataFrame operators: staging, marts, metrics, lifecycle analyses,
profiling, data-quality checks, monitors and sinks."""
