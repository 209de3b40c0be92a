"""Query plan utilities shared by the operators: partitioning, skew handling and checkpointing."""
