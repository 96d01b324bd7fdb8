"""Water level models. Spark builds, splits and partitions the rows; NumPy runs the computation within each task."""
