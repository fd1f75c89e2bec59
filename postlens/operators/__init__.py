"""DataFrame-to-DataFrame operators; the same functions serve batch jobs and micro-batches."""
