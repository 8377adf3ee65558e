"""The jobs, one module per data domain."""
