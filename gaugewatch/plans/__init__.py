"""End-to-end batch jobs. Each can be safely rerun after an interruption."""
