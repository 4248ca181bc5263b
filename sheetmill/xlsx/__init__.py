"""Read and write individual xlsx files inside Spark tasks."""
