"""Sources and sinks: landing files, the stage and published batches."""
