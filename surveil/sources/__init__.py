"""Extract readers, table storage and audit logging."""
