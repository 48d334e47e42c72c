"""Jobs that keep results current from file streams, restartable from their checkpoints."""
