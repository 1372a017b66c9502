"""DataFrame operators that Spark lacks, each written so that one hot key cannot overload a task."""
