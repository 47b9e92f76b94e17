"""DataFrame operators, parameterized by column name and independent of file I/O and jobs."""
