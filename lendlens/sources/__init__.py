"""Read and write tables, CSV files, reports and models on any Hadoop-compatible file system."""
