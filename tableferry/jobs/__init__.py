"""End-to-end jobs that read data, write it and report the number of rows written."""
